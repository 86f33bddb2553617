"""featurekit: feature preparation and simple model evaluation as Spark jobs.

Every operator is a function from DataFrames to a DataFrame, built from Spark
SQL expressions so Catalyst can push filters and prune columns, and so the work
runs partitioned across executors.  Python runs inside tasks only where no
built-in expression fits: the tiled distance kernels of the neighbour search.
"""

__version__ = "0.1.0"

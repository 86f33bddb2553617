"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they compile into
whole-stage code and work unchanged in batch and streaming plans.
"""

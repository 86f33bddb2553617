"""DataFrame operators: deduplication, statistics, scaling, bucketing, labels,
text weighting, clustering, neighbour search and evaluation."""

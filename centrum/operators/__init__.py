"""DataFrame operators: assignment, aggregation, k-means, evaluation, scaling."""

"""Column expressions: vector arithmetic, distances, parsing and text form."""

from centrum.functions.vectors import (
    cosine_distance,
    distance_function,
    euclidean_distance,
    manhattan_distance,
    squared_euclidean,
    vector_add,
    vector_divide,
    vector_scale,
)

__all__ = [
    "cosine_distance",
    "distance_function",
    "euclidean_distance",
    "manhattan_distance",
    "squared_euclidean",
    "vector_add",
    "vector_divide",
    "vector_scale",
]

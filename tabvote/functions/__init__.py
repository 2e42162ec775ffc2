"""Column expressions shared by the operators (all JVM-side)."""

from tabvote.functions.hashing import hashed_uniform, order_key, hashed_uniform_py
from tabvote.functions.arrays import (
    elem, dense_array, first_argmax, first_argmin, sq_dist, sq_dists, is_decimal_number,
    decimal_floor,
)

__all__ = [
    "hashed_uniform", "order_key", "hashed_uniform_py", "elem", "dense_array",
    "first_argmax", "first_argmin", "sq_dist", "sq_dists", "is_decimal_number", "decimal_floor",
]

"""Column expressions shared by the operators: vectors, numbers and random starts."""

from nnfactor.functions.arrays import dot, literal_vector, scale
from nnfactor.functions.random import hashed_normal, random_features

__all__ = [
    "dot",
    "hashed_normal",
    "literal_vector",
    "random_features",
    "scale",
]

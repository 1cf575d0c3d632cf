"""Expressions over vector columns, all in double precision."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, log, size

from kinscope.rules import EMBEDDING_WIDTH

# Minimum divisor when normalizing, so a zero vector stays zero.
NORM_FLOOR = 1e-12


def double_literal(number: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"({float(number)!r}D)"


def vector_norm(column: str) -> Column:
    """Return the L2 norm, or null if any element is null."""
    return expr(f"sqrt(aggregate({column}, 0D, (total, x) -> total + double(x) * x))")


def dot_with(column: str, vector: Sequence[float]) -> Column:
    """Return the dot product of a vector column and a constant vector."""
    vector_sql = f"array({', '.join(map(double_literal, vector))})"
    products_sql = f"zip_with({column}, {vector_sql}, (x, y) -> x * y)"
    return expr(f"aggregate({products_sql}, 0D, (total, product) -> total + product)")


def is_well_formed(column: str, dim: int = EMBEDDING_WIDTH) -> Column:
    """Check whether the vector has exactly `dim` elements, all finite."""
    return (size(column) == dim) & (vector_norm(column) < float("inf"))


def is_searchable(column: str, dim: int = EMBEDDING_WIDTH) -> Column:
    """Check whether the vector is well formed and nonzero, so cosine similarity is defined."""
    # The logarithm is null for a zero norm, and finite for any other finite norm.
    return (size(column) == dim) & (log(vector_norm(column)) < float("inf"))

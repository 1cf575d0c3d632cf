"""Transformations for DataFrames with a vector column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform, when

from kinscope.functions.vectors import NORM_FLOOR, is_searchable, vector_norm
from kinscope.rules import EMBEDDING_WIDTH


def filter_valid_embeddings(
    embeddings: DataFrame, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Keep rows whose `embedding` is a nonzero vector of `width` finite values."""
    return embeddings.filter(is_searchable("embedding", width))


def l2_normalize(df: DataFrame, column: str) -> DataFrame:
    """Scale a vector column to unit length and add its original L2 norm as `norm`."""
    # Referencing `norm` twice stops Spark inlining it in the lambda and recomputing it per element.
    divisor = when(col("norm") > NORM_FLOOR, col("norm")).otherwise(NORM_FLOOR)
    with_norm_df = df.withColumn("norm", vector_norm(column))
    return with_norm_df.withColumn(
        column, transform(column, lambda value: value / divisor)
    )


def explode_vector(df: DataFrame, column: str) -> DataFrame:
    """Explode a vector column into one row per element, with a zero-based `slot` and `value`."""
    # A non-outer explode would add a filter on the vector, causing it to be computed twice.
    explode_expr = f"posexplode_outer({column}) AS (slot, value)"
    return df.selectExpr(
        *(explode_expr if name == column else name for name in df.columns)
    )

"""Rank scored rows: global top-k, top-k per key and full global ranking."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from kinscope.functions.money import round_half_even
from kinscope.rules import SCORE_DIGITS, TIE_DIGITS
from kinscope.sources.workspace import checkpointed


def order_by_score_desc(
    score: str = "cosine", tie_break: str = "account_id"
) -> list[Column]:
    """Return sort keys for descending `score`, ignoring floating-point noise, then `tie_break`."""
    return [expr(f"-rint({score} * 1e{TIE_DIGITS})"), col(tie_break)]


def with_similarity_score(scored: DataFrame) -> DataFrame:
    """Replace the exact `cosine` with the rounded `similarity_score`, as the last column."""
    score = round_half_even(col("cosine"), SCORE_DIGITS)
    return scored.withColumn("similarity_score", score).drop("cosine")


def top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """Return the first `k` rows by `order_by` with their `rank`. Each task emits at most `k`."""
    sort_keys = (key.alias(f"key{index}") for index, key in enumerate(order_by))
    entry = struct(*sort_keys, struct(*df.columns).alias("fields"))
    top_rows = (
        df.orderBy(order_by).limit(k).agg(sort_array(collect_list(entry)).alias("best"))
    )
    return top_rows.select(posexplode("best")).selectExpr(
        "pos + 1 AS rank", "col.fields.*"
    )


def top_k_per_key(matches: DataFrame, key: str, k: int) -> DataFrame:
    """Return the `k` highest-scoring matches per `key`, with their `rank`."""
    rank = row_number().over(Window.partitionBy(key).orderBy(order_by_score_desc()))
    return matches.withColumn("rank", rank).filter(f"rank <= {k}")


def rank_all(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Add a consecutive global `rank` without moving all rows into a single partition.

    Rows are range-partitioned, then sorted and numbered within each partition. A checkpoint keeps
    the row ids stable, and per-partition counts give each partition's rank offset.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(order_by)
    numbered = checkpointed(
        partitioned.selectExpr(
            "*", "spark_partition_id() _range", "monotonically_increasing_id() _row"
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_row_id, _), start_rank in zip(
        partition_stats, accumulate((s[2] for s in partition_stats), initial=1)
    ):
        offsets[partition_id] = start_rank - first_row_id
    offset_expr = f"array({', '.join(f'{value}L' for value in offsets)})[_range]"
    return numbered.selectExpr(*df.columns, f"_row + {offset_expr} AS rank")

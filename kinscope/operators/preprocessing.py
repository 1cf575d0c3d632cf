"""Impute, scale and encode feature rows into model input vectors.

Fitting is a distributed aggregation that yields one small record per column. Those records are
inlined into query plans as literals, so encoding is a projection with no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    log1p,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from kinscope.functions.cleaning import blank_to_null
from kinscope.functions.vectors import double_literal
from kinscope.operators.aggregates import finite_mean
from kinscope.rules import SIZE_BANDS, OLDEST_RECENCY_BUCKET
from kinscope.schemas import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    RECENCY_COLUMN,
    SIZE_COLUMN,
)
from kinscope.session import run_concurrently, create_small_dataframe
from kinscope.sources.workspace import checkpointed

# Above this many distinct recency values, the categories are not stored. The statistics then
# support everything except one-hot encoding.
MAX_LISTED_BUCKETS = 1_000_000

STATS_SCHEMA = (
    "column_name string, missing_count bigint, fill_text string, fill_value double, "
    "categories array<int>, centre double, scale double"
)


@dataclass(frozen=True)
class ColumnStats:
    """Fitted statistics for one column. Fields that do not apply are None."""

    column_name: str
    missing_count: int
    fill_text: str | None = None
    fill_value: float | None = None
    categories: list[int] | None = None
    centre: float | None = None
    scale: float | None = None


FeatureStats = Mapping[str, ColumnStats]


def stats_to_dataframe(spark: SparkSession, stats: FeatureStats) -> DataFrame:
    """Convert fitted statistics to a DataFrame with one row per feature column."""
    return create_small_dataframe(
        spark, map(asdict, stats.values()), STATS_SCHEMA
    ).coalesce(1)


def read_stats(table: DataFrame) -> FeatureStats:
    """Read fitted statistics from a table produced by `stats_to_dataframe`."""
    expected_columns = (RECENCY_COLUMN, SIZE_COLUMN, *NUMERIC_COLUMNS)
    rows = table.take(len(expected_columns) + 1)
    if sorted(row.column_name for row in rows) != sorted(expected_columns):
        raise ValueError(
            "the saved statistics do not describe each feature column once"
        )
    return {row.column_name: ColumnStats(**row.asDict()) for row in rows}


def fit_feature_stats(features: DataFrame, overdrafts: bool = False) -> FeatureStats:
    """Fit imputation values, recency categories and scaling parameters on all rows.

    Negative monetary amounts are treated as 0. With `overdrafts`, this applies only to amounts
    of -1 or less, where log1p is undefined.
    """
    fit_fns = (_fit_recency, _fit_size, partial(_fit_numeric, overdrafts=overdrafts))
    fitted = run_concurrently(
        features.sparkSession, (partial(fit, features) for fit in fit_fns)
    )
    return {
        col_stats.column_name: col_stats for result in fitted for col_stats in result
    }


def get_fitted_buckets(stats: FeatureStats) -> list[int]:
    """Return the fitted recency buckets in ascending order, for one-hot encoding."""
    if stats[RECENCY_COLUMN].categories is None:
        raise ValueError(
            f"{RECENCY_COLUMN} has over {MAX_LISTED_BUCKETS} values, too many to list"
        )
    return stats[RECENCY_COLUMN].categories


def _fit_recency(features: DataFrame) -> list[ColumnStats]:
    counts = checkpointed(features.groupBy(RECENCY_COLUMN).count())
    missing_count, mode, distinct_count = counts.selectExpr(
        f"coalesce(sum(count) FILTER (WHERE {RECENCY_COLUMN} IS NULL), 0)",
        f"min_by({RECENCY_COLUMN}, struct(-count, {RECENCY_COLUMN})) FILTER (WHERE {RECENCY_COLUMN} IS NOT NULL)",
        f"count({RECENCY_COLUMN})",
    ).first()
    mode = OLDEST_RECENCY_BUCKET if mode is None else mode
    buckets = None
    if distinct_count <= MAX_LISTED_BUCKETS:
        buckets = sorted(counts.toArrow()[RECENCY_COLUMN].drop_null().to_pylist()) or [
            mode
        ]
    return [
        ColumnStats(
            RECENCY_COLUMN, missing_count, fill_text=str(mode), categories=buckets
        )
    ]


def _fit_size(features: DataFrame) -> list[ColumnStats]:
    sizes = features.select(blank_to_null(col(SIZE_COLUMN))).toDF(SIZE_COLUMN)
    nulls_then_most_frequent = (isnotnull(SIZE_COLUMN), desc("count"), SIZE_COLUMN)
    counts = dict(
        sizes.groupBy(SIZE_COLUMN).count().orderBy(*nulls_then_most_frequent).take(2)
    )
    return [
        ColumnStats(
            SIZE_COLUMN, counts.pop(None, 0), fill_text=next(iter(counts), None)
        )
    ]


def _fit_numeric(features: DataFrame, overdrafts: bool) -> list[ColumnStats]:
    """Compute the moments of non-missing values in one pass, then adjust them for imputation."""
    value_exprs = ", ".join(
        _clean_numeric_expr(features, name, overdrafts) for name in NUMERIC_COLUMNS
    )
    is_money = f"place IN {tuple(map(NUMERIC_COLUMNS.index, MONEY_COLUMNS))}"
    transformed_expr = f"if({is_money}, log1p(value), value)"
    moments = (
        features.selectExpr(f"posexplode(array({value_exprs})) AS (place, value)")
        .groupBy("place")
        .agg(
            expr("count(*) - count(value) AS missing"),
            expr("1 - count(value) / count(*) AS gaps"),
            # Rounding error in the mean would give a constant column a nonzero variance.
            expr("min(value) <=> max(value) AS constant"),
            zeroifnull(finite_mean("value")).alias("fill"),
            expr(f"avg({transformed_expr}) AS mean"),
            expr(f"var_pop({transformed_expr}) AS variance"),
        )
    )
    pooled = moments.withColumn(
        "filled", expr(f"if({is_money}, log1p(fill), fill)")
    ).selectExpr(
        "place",
        "missing",
        "fill",
        "if(constant, filled, mean + gaps * (filled - mean))",
        "if(constant, 1, sqrt((1 - gaps) * (variance + gaps * pow(filled - mean, 2))))",
    )
    stats_by_column = {
        NUMERIC_COLUMNS[index]: values for index, *values in pooled.collect()
    }

    def build_column_stats(name: str) -> ColumnStats:
        missing_count, fill_value, centre, scale = stats_by_column.get(
            name, (0, 0.0, 0.0, 1.0)
        )
        scaling = (
            {} if name in FLAG_COLUMNS else {"centre": centre, "scale": scale or 1.0}
        )
        return ColumnStats(name, missing_count, fill_value=fill_value, **scaling)

    return [build_column_stats(name) for name in NUMERIC_COLUMNS]


def _clean_numeric_expr(features: DataFrame, name: str, overdrafts: bool) -> str:
    """Build SQL that casts to double, nulls non-finite values and zeroes out-of-range amounts."""
    if name not in MONEY_COLUMNS and isinstance(
        features.schema[name].dataType, IntegralType
    ):
        return f"double({name})"
    lower_bound = -1 if overdrafts else 0
    value = (
        f"if({name} > {lower_bound}, {name}, 0D)"
        if name in MONEY_COLUMNS
        else f"double({name})"
    )
    return f"if(abs(double({name})) < double('inf'), {value}, NULL)"


def impute_mode(features: DataFrame, stats: FeatureStats) -> DataFrame:
    """Impute missing company sizes and recency buckets with the fitted mode."""
    size = coalesce(blank_to_null(col(SIZE_COLUMN)), lit(stats[SIZE_COLUMN].fill_text))
    bucket = coalesce(RECENCY_COLUMN, lit(int(stats[RECENCY_COLUMN].fill_text)))
    return features.withColumns({SIZE_COLUMN: size, RECENCY_COLUMN: bucket})


def impute_mean(
    features: DataFrame,
    stats: FeatureStats,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    overdrafts: bool = False,
) -> DataFrame:
    """Impute null, NaN and infinite values with the fitted column mean.

    Negative monetary amounts become 0; with `overdrafts`, only amounts of -1 or less do.
    """

    def impute(name: str) -> Column:
        mean = double_literal(stats[name].fill_value)
        return expr(
            f"coalesce({_clean_numeric_expr(features, name, overdrafts)}, {mean})"
        )

    return features.withColumns({name: impute(name) for name in columns})


def one_hot_encode(column: str, categories: Sequence[int]) -> list[Column]:
    """Return one 0/1 indicator column per category. Unknown values encode as all zeros."""
    return [expr(f"int({column} <=> {value})") for value in categories]


def ordinal_encode(column: str, categories: Sequence[str] = SIZE_BANDS) -> Column:
    """Return the value's zero-based index in `categories`, or -1 for unknown values."""
    position = array_position(lit(list(categories)), col(column))
    return zeroifnull(position).cast("int") - 1


def standard_scale(
    features: DataFrame, stats: FeatureStats, columns: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Replace imputed columns with their z-scores, using the population standard deviation."""

    def standardize(col_stats: ColumnStats) -> Column:
        centre = double_literal(col_stats.centre)
        scale = double_literal(col_stats.scale)
        return expr(f"({col_stats.column_name} - {centre}) / {scale}")

    return features.withColumns({name: standardize(stats[name]) for name in columns})


def log_scale(features: DataFrame, stats: FeatureStats) -> DataFrame:
    """Replace the imputed monetary columns with the z-scores of ln(1 + amount)."""
    log_transformed = features.withColumns(
        {name: log1p(name) for name in MONEY_COLUMNS}
    )
    return standard_scale(log_transformed, stats, MONEY_COLUMNS)


def fill_and_scale(
    features: DataFrame, stats: FeatureStats, overdrafts: bool = False
) -> DataFrame:
    """Impute all model columns, then standardize counts and log-transformed monetary amounts."""
    imputed = impute_mean(impute_mode(features, stats), stats, overdrafts=overdrafts)
    return log_scale(standard_scale(imputed, stats), stats)


def vector_width(buckets: Sequence[int]) -> int:
    """Return the feature vector length when the given recency buckets are one-hot encoded."""
    return len(buckets) + 1 + len(NUMERIC_COLUMNS)


def apply_features(
    features: DataFrame,
    stats: FeatureStats,
    keys: Sequence[str],
    buckets: Sequence[int] | None = None,
    overdrafts: bool = False,
) -> DataFrame:
    """Encode rows with previously fitted statistics, returning `keys` and a `vector` column.

    `buckets` overrides the fitted recency categories, for a model that expects different ones.
    """
    scaled = fill_and_scale(features, stats, overdrafts)
    indicators = one_hot_encode(RECENCY_COLUMN, buckets or get_fitted_buckets(stats))
    vector = array(*indicators, ordinal_encode(SIZE_COLUMN), *NUMERIC_COLUMNS)
    return scaled.select(*keys, vector.alias("vector"))


def assemble_features(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit statistics on `features` and encode the same rows as vectors."""
    return apply_features(features, fit_feature_stats(features), keys)

"""Feature vectorization and distribution monitoring."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    percentile_approx,
    raise_error,
    when,
)

from kinscope.functions.cleaning import finite_or_null
from kinscope.operators import preprocessing
from kinscope.operators.accounts import account_features, deduplicate_accounts
from kinscope.operators.aggregates import aggregate_by_key, finite_stddev, finite_mean
from kinscope.operators.joins import union_all
from kinscope.operators.vectors import explode_vector
from kinscope.plans.book import SavedArtifacts
from kinscope.rules import AS_OF, FeatureRules
from kinscope.schemas import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    RECENCY_COLUMN,
    SIZE_COLUMN,
)
from kinscope.sources.tables import read_sources
from kinscope.sources.workspace import checkpointed, resolve_work_folder

NUMERIC_FEATURES = tuple(
    name for name in FEATURE_COLUMNS if name not in (SIZE_COLUMN, RECENCY_COLUMN)
)
MEASURE_COLUMNS = tuple(name for name in NUMERIC_FEATURES if name not in FLAG_COLUMNS)
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of each percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500


def feature_stats_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, fit: bool = True
) -> DataFrame:
    """Return the saved imputation values, categories and scaling parameters.

    If `fit` is False, the statistics must already exist.
    """
    stats = SavedArtifacts(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    ).saved_stats(fit)
    cardinality_error = raise_error(f"{RECENCY_COLUMN} has too many values to list")
    categories = coalesce(
        "categories", when(col("column_name") == RECENCY_COLUMN, cardinality_error)
    )
    return stats.withColumn("categories", categories)


def impute_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing model features in the saved profiles with the column mode or mean."""
    artifacts = SavedArtifacts(spark, data_dir)
    imputed = preprocessing.impute_mode(artifacts.profiles, artifacts.stats)
    return preprocessing.impute_mean(imputed, artifacts.stats).drop(
        "recorded_interview_count"
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each profile's size band and one-hot encode its login recency."""
    artifacts = SavedArtifacts(spark, data_dir)
    indicators = preprocessing.one_hot_encode(
        RECENCY_COLUMN, preprocessing.get_fitted_buckets(artifacts.stats)
    )
    return preprocessing.impute_mode(artifacts.profiles, artifacts.stats).select(
        "profile_id",
        preprocessing.ordinal_encode(SIZE_COLUMN).alias("size_code"),
        array(*indicators).alias("recency_slots"),
    )


def scale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of each profile's activity counts and log-transformed monetary amounts."""
    artifacts = SavedArtifacts(spark, data_dir)
    imputed = preprocessing.impute_mean(artifacts.profiles, artifacts.stats)
    scaled = preprocessing.log_scale(
        preprocessing.standard_scale(imputed, artifacts.stats), artifacts.stats
    )
    return scaled.select("profile_id", *COUNT_COLUMNS, *MONEY_COLUMNS)


def profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved profile's feature vector, one row per slot."""
    profiles = SavedArtifacts(spark, data_dir).profiles
    return explode_vector(
        preprocessing.assemble_features(profiles, ["profile_id"]), "vector"
    )


def build_root_vectors(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[DataFrame, int]:
    """Build feature vectors for verified root accounts directly from the source tables.

    Return an (account_id, vector) DataFrame and the vector dimension.
    """
    features = checkpointed(
        account_features(read_sources(spark, data_dir), FeatureRules(as_of))
    )
    stats = preprocessing.fit_feature_stats(features)
    vectors = preprocessing.apply_features(
        deduplicate_accounts(features), stats, ["account_id"]
    )
    return vectors, preprocessing.vector_width(preprocessing.get_fitted_buckets(stats))


def account_vectors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each verified root account's feature vector, one row per slot."""
    return explode_vector(build_root_vectors(spark, data_dir, as_of)[0], "vector")


def apply_feature_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Vectorize each valid incoming record using the saved statistics, without refitting them."""
    artifacts = SavedArtifacts(spark, data_dir, resolve_work_folder(spark, work_dir))
    vectors = preprocessing.apply_features(
        artifacts.lines.good, artifacts.stats, ["line_id", "account_id"]
    )
    return explode_vector(vectors, "vector")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between incoming and saved profiles to help decide when to refit.

    `shift` is the change in a column's mean, in standard deviations of the saved profiles.
    `outside_count` is the number of incoming values outside the saved range.
    """
    artifacts = SavedArtifacts(spark, data_dir)
    baseline_stats = aggregate_by_key(
        _unpivot_finite_values(artifacts.profiles, NUMERIC_FEATURES),
        "column_name",
        {
            "saved_count": count("value"),
            "saved_mean": finite_mean("value"),
            "saved_deviation": finite_stddev("value"),
            "lowest": F.min("value"),
            "highest": F.max("value"),
        },
    )
    # Safe to collect to the driver: one row per feature column, regardless of data size.
    baseline_stats = spark.createDataFrame(baseline_stats.toArrow())
    incoming_stats = aggregate_by_key(
        _unpivot_finite_values(artifacts.lines.good, NUMERIC_FEATURES).join(
            broadcast(baseline_stats), "column_name"
        ),
        "column_name",
        {
            "new_count": count("value"),
            "new_mean": finite_mean("value"),
            "outside_count": expr("count_if(value NOT BETWEEN lowest AND highest)"),
        },
    )
    return baseline_stats.join(incoming_stats, "column_name").selectExpr(
        "column_name",
        "saved_count",
        "new_count",
        "saved_mean",
        "new_mean",
        "saved_deviation",
        "try_divide(new_mean - saved_mean, saved_deviation) AS shift",
        "outside_count",
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the long-tailed monetary and activity features in a single scan."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    aggregations = {
        "value_count": count("value"),
        "found": percentile_approx("value", probabilities, QUANTILE_ACCURACY),
    }
    values = _unpivot_finite_values(
        SavedArtifacts(spark, data_dir).profiles, MEASURE_COLUMNS
    )
    return (
        aggregate_by_key(values, "column_name", aggregations)
        .selectExpr("*", f"posexplode(array{PERCENTILES}) AS (place, percentile)")
        .selectExpr("column_name", "percentile", "value_count", "found[place] AS value")
    )


def _unpivot_finite_values(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` to (column_name, value), replacing non-finite values with null.

    An all-null padding row ensures that every column appears even if the input is empty.
    """
    padded = union_all(
        [features, features.sparkSession.range(1, numPartitions=1).select()]
    )
    values = padded.unpivot([], list(columns), "column_name", "value")
    return values.withColumn("value", finite_or_null(col("value")))

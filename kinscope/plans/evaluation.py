"""Evaluation metrics for look-alike recommendations across all accounts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from kinscope.operators import graph
from kinscope.operators.accounts import first_profiles
from kinscope.operators.aggregates import aggregate_by_key
from kinscope.operators.autoencoder import embed_rows
from kinscope.operators.joins import semi_join_accounts
from kinscope.operators.preprocessing import apply_features
from kinscope.operators.recommend import attach_profiles
from kinscope.operators.search import ExactSearch
from kinscope.operators.training import (
    DEFAULT_TRAINING,
    SEED,
    TrainingSettings,
    train_autoencoder,
)
from kinscope.operators.vectors import filter_valid_embeddings
from kinscope.plans.book import SavedArtifacts
from kinscope.session import run_concurrently
from kinscope.sources.workspace import checkpointed, scratch_table, resolve_work_folder

CATEGORICAL_COLUMNS = (
    "is_premium",
    "is_unlimited",
    "subscription_status",
    "company_size",
    "since_last_login",
)


def lookalike_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the query-neighbor match rate and a random baseline for each categorical column."""
    artifacts = SavedArtifacts(spark, data_dir)
    search = ExactSearch(artifacts.embeddings)
    profiles = first_profiles(artifacts.profiles).select(
        "account_id", *CATEGORICAL_COLUMNS
    )
    features = checkpointed(semi_join_accounts(profiles, search.candidates))
    queries = features.selectExpr(
        "account_id AS query_id", f"struct({', '.join(CATEGORICAL_COLUMNS)}) AS asker"
    )
    pairs = attach_profiles(search.lookalikes(), features, search.count).join(
        queries, "query_id"
    )
    count_exprs = ", ".join(
        f"""struct('{name}' AS column_name, count({name}, asker.{name}) AS pair_count,
                   count_if({name} = asker.{name}) AS agreeing_pairs)"""
        for name in CATEGORICAL_COLUMNS
    )
    agreement = (
        pairs.selectExpr(f"array({count_exprs}) AS tallies")
        .selectExpr("inline(tallies)")
        .withColumn("agreement", try_divide("agreeing_pairs", "pair_count"))
    )
    string_features = features.selectExpr(
        *(f"string({name}) AS {name}" for name in CATEGORICAL_COLUMNS)
    )
    values = string_features.unpivot([], None, "column_name", "value").dropna()
    baseline_aggregations = {"chance": expr("sum(pow(count, 2)) / pow(sum(count), 2)")}
    baseline = aggregate_by_key(
        values.groupBy(values.columns).count(), "column_name", baseline_aggregations
    )
    return agreement.join(baseline, "column_name", "left")


def lookalike_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each account is recommended, to find those always or never recommended."""
    search = ExactSearch(SavedArtifacts(spark, data_dir).embeddings)
    return graph.exposure(search.candidates, checkpointed(search.lookalikes()))


def lookalike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peer groups as connected components of the mutual recommendation graph."""
    search = ExactSearch(SavedArtifacts(spark, data_dir).embeddings)
    return graph.connected_components(
        search.candidates, graph.mutual_links(search.lookalikes())
    )


def lookalike_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-account neighbor overlap between saved embeddings and the saved model's output."""
    artifacts = SavedArtifacts(spark, data_dir)
    return _compare_neighbors(
        artifacts.embeddings,
        artifacts.embed(first_profiles(artifacts.profiles), ["account_id"]),
    )


def retrain_stability(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seed: int = SEED + 1,
) -> DataFrame:
    """Measure per-account neighbor overlap after retraining the model with a different seed.

    Any retraining causes this much churn, so it is the baseline for evaluating a real model change.
    """
    artifacts = SavedArtifacts(spark, data_dir, resolve_work_folder(spark, work_dir))
    training_data = artifacts.training_set()
    progress_dir = f"{artifacts.work_dir}/stability/progress"
    vectors = apply_features(
        first_profiles(artifacts.profiles), artifacts.stats, ["account_id"]
    )
    run_settings = DEFAULT_TRAINING, TrainingSettings(seed=seed)
    tasks = (
        partial(train_autoencoder, training_data, settings, progress_dir)
        for settings in run_settings
    )
    return _compare_neighbors(
        *(embed_rows(vectors, run.model) for run in run_concurrently(spark, tasks))
    )


def _compare_neighbors(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute neighbor overlap between two sets of embeddings, for accounts valid in both."""
    valid_dfs = filter_valid_embeddings(old_df).toDF(
        "account_id", "old"
    ), filter_valid_embeddings(new_df).toDF("account_id", "new")
    # Force a sort-merge join: Spark estimates a computed array as one element and would broadcast all vectors.
    joined, _ = scratch_table(
        valid_dfs[0].join(valid_dfs[1].hint("merge"), "account_id")
    )

    def find_neighbors(column: str) -> DataFrame:
        return ExactSearch(joined.withColumnRenamed(column, "embedding")).lookalikes()

    searches = (partial(find_neighbors, column) for column in ("old", "new"))
    return graph.neighbor_overlap(
        joined, *run_concurrently(joined.sparkSession, searches)
    )

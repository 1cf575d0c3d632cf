"""Jobs that build, upsert and cluster embeddings."""

from pyspark.sql import DataFrame, SparkSession

from kinscope.functions.vectors import is_well_formed
from kinscope.operators.accounts import get_latest_lines
from kinscope.operators.segments import NUM_SEGMENTS, segment_accounts
from kinscope.operators.vectors import l2_normalize, explode_vector
from kinscope.plans.book import SavedArtifacts
from kinscope.session import run_concurrently
from kinscope.sources.feature_files import get_quarantine_table
from kinscope.sources.saved import UpsertTable
from kinscope.sources.tables import locate_table, read_table
from kinscope.sources.workspace import resolve_work_folder


def embedding_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each account's normalized embedding from the saved model; return a row per element."""
    store = SavedArtifacts(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    ).embedding_store()
    return explode_vector(store.load().select("account_id", "embedding"), "embedding")


def upsert_batch_embeddings(artifacts: SavedArtifacts, store: UpsertTable) -> None:
    """Embed and upsert the batch's latest valid line per account, and quarantine invalid lines."""
    valid_df, invalid_df = artifacts.lines
    batch_id = locate_table(
        artifacts.spark, artifacts.data_dir, "profile_lines"
    ).stamp()
    embeddings = artifacts.embed(get_latest_lines(valid_df), ["account_id", "line_id"])
    writes = [
        lambda: store.take_delivery(batch_id, embeddings),
        lambda: get_quarantine_table(artifacts.spark, artifacts.work_dir).upsert(
            invalid_df
        ),
    ]
    run_concurrently(artifacts.spark, writes)


def embedding_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert an incoming file and return the embedding store, without refitting or retraining."""
    artifacts = SavedArtifacts(spark, data_dir, resolve_work_folder(spark, work_dir))
    store = artifacts.embedding_store()
    upsert_batch_embeddings(artifacts, store)
    return explode_vector(
        store.load().select("account_id", "embedding", "line_id"), "embedding"
    )


def normalize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize well-formed saved embeddings; return a row per element with the original `norm`."""
    embeddings = read_table(spark, data_dir, "saved_embeddings").filter(
        is_well_formed("embedding")
    )
    return explode_vector(l2_normalize(embeddings, "embedding"), "embedding")


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster embeddings and return each account's segment and distance to its centroid."""
    return segment_accounts(SavedArtifacts(spark, data_dir).embeddings, segments)

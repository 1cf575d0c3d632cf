"""Streaming jobs that embed profiles and serve look-alike requests as they arrive."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, struct

from kinscope.operators.accounts import get_latest_lines
from kinscope.operators.joins import join_many_to_one
from kinscope.operators.ranking import with_similarity_score
from kinscope.operators.search import ExactSearch
from kinscope.operators.vectors import explode_vector
from kinscope.plans.book import SavedArtifacts
from kinscope.session import run_concurrently
from kinscope.sources.feature_files import parse_feature_lines, get_quarantine_table
from kinscope.sources.saved import AppendOnlyTable, UpsertTable
from kinscope.sources.workspace import (
    checkpointed,
    checkpoint_and_count,
    resolve_work_folder,
)
from kinscope.streaming.feeds import (
    StreamingTable,
    deduplicate_stream,
    start,
    stream_table,
)


def start_profile_embeddings_stream(
    lines: DataFrame,
    embed: Callable[[DataFrame, Sequence[str]], DataFrame],
    folder: str,
    interval: str | None = None,
) -> StreamingTable:
    """Upsert the embedding of each account's latest valid line, and quarantine invalid lines.

    `embed(df, keys)` applies frozen statistics and a frozen model. The sink keeps the highest
    `line_id`, so a late-arriving line cannot overwrite a newer one and no batch has to read the
    sink.
    """
    spark = lines.sparkSession
    sink = UpsertTable(spark, f"{folder}/table", ["account_id"], newest_by="line_id")

    def embed_batch(batch_df: DataFrame, label: str) -> None:
        valid_df, invalid_df = parse_feature_lines(batch_df)
        writes = [
            lambda: sink.upsert(
                embed(get_latest_lines(valid_df), ["account_id", "line_id"]), label
            ),
            lambda: get_quarantine_table(spark, folder).upsert(invalid_df, label),
        ]
        run_concurrently(spark, writes)

    return StreamingTable(start(lines, folder, embed_batch, interval), sink)


def start_search_requests_stream(
    requests_df: DataFrame,
    search: ExactSearch,
    folder: str,
    interval: str | None = None,
) -> StreamingTable:
    """Serve each request id once, writing results to `answers` and unmatched ids to `unanswered`.

    Each account is searched once per micro-batch, regardless of how many requests reference it.
    """
    spark = requests_df.sparkSession
    results_sink = AppendOnlyTable(spark, f"{folder}/answers")
    unmatched_sink = AppendOnlyTable(spark, f"{folder}/unanswered")

    def search_batch(batch_df: DataFrame, label: str) -> None:
        batch_df, row_count = checkpoint_and_count(batch_df)
        neighbors_agg = collect_list(struct("rank", "account_id", "similarity_score"))
        scored_df = with_similarity_score(search.for_accounts(batch_df))
        neighbors_df = (
            scored_df.groupBy("query_id")
            .agg(neighbors_agg)
            .toDF("account_id", "entries")
        )
        joined_df = checkpointed(
            join_many_to_one(batch_df, neighbors_df, "account_id", "left", row_count)
        )
        results_df = joined_df.selectExpr(
            "request_id", "account_id AS query_id", "entries"
        )
        results_df = results_df.selectExpr("request_id", "query_id", "inline(entries)")
        unmatched_df = joined_df.filter("entries IS NULL").select(
            "request_id", "account_id"
        )
        run_concurrently(
            spark,
            [
                lambda: results_sink.append(results_df, label),
                lambda: unmatched_sink.append(unmatched_df, label),
            ],
        )

    unique_requests_df = deduplicate_stream(requests_df, "request_id")
    return StreamingTable(
        start(unique_requests_df, folder, search_batch, interval), results_sink
    )


def stream_profile_embeddings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available profile lines and return the latest embedding for each account."""
    artifacts = SavedArtifacts(spark, data_dir, resolve_work_folder(spark, work_dir))
    folder = f"{artifacts.work_dir}/streams/profile_embeddings"
    lines = stream_table(spark, data_dir, "profile_lines", folder)
    embeddings_df = start_profile_embeddings_stream(
        lines, artifacts.embed, folder
    ).result()
    return explode_vector(
        embeddings_df.select("account_id", "embedding", "line_id"), "embedding"
    )


def stream_recommendations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available requests and return the look-alikes for each."""
    folder = f"{resolve_work_folder(spark, work_dir)}/streams/recommendations"
    requests_df = stream_table(spark, data_dir, "lookalike_requests", folder)
    search = ExactSearch(SavedArtifacts(spark, data_dir).embeddings)
    return start_search_requests_stream(requests_df, search, folder).result()

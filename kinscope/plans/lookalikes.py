"""Look-alike (nearest neighbor) search over saved account embeddings.

Accounts are ranked by cosine similarity, with ties broken by ascending account ID. Accounts with
malformed or all-zero embeddings are excluded from both queries and candidates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from kinscope.operators import recommend
from kinscope.operators.accounts import first_profiles
from kinscope.operators.joins import semi_join_accounts, union_all
from kinscope.operators.ranking import with_similarity_score
from kinscope.operators.refresh import LIST_KEYS, get_neighbors_with_previous_ranks
from kinscope.operators.search import ApproximateSearch, ExactSearch
from kinscope.operators.vectors import filter_valid_embeddings
from kinscope.plans.book import SavedArtifacts
from kinscope.plans.embeddings import upsert_batch_embeddings
from kinscope.rules import NUM_NEIGHBORS, SIZE_BANDS
from kinscope.session import run_concurrently
from kinscope.sources.saved import UpsertTable, SnapshotTable
from kinscope.sources.tables import locate_table, read_table, read_tables
from kinscope.sources.workspace import scratch_table, resolve_work_folder

# Default query account when the caller does not specify one.
EXAMPLE_ACCOUNT = 9579


def recommend_account(
    spark: SparkSession,
    data_dir: str,
    account_id: int = EXAMPLE_ACCOUNT,
    k: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Return an account's top-k neighbors with their profiles, or no rows if the ID is unknown."""
    profiles, embeddings = read_tables(
        spark, data_dir, "saved_profiles", "saved_embeddings"
    )
    return recommend.recommend(
        profiles, embeddings, account_id, k, choose=first_profiles
    )


def recommend_batch(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return the top-k neighbors with their profiles for every account in the requests table."""
    profiles, embeddings, requests = read_tables(
        spark, data_dir, "saved_profiles", "saved_embeddings", "lookalike_requests"
    )
    return recommend.recommend_batch(
        profiles, embeddings, requests, k, choose=first_profiles
    )


def similarity_ranking(
    spark: SparkSession, data_dir: str, account_id: int = EXAMPLE_ACCOUNT
) -> DataFrame:
    """Score and rank all other accounts by similarity to the given account."""
    scores = recommend.cosine_scores(
        read_table(spark, data_dir, "saved_embeddings"), account_id
    )
    return with_similarity_score(recommend.rank_by_similarity(scores, account_id))


def lookalikes_all_accounts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Compute every account's exact neighbors and save them in sorted files for lookup by `query_id`."""
    neighbors = ExactSearch(SavedArtifacts(spark, data_dir).embeddings, k).lookalikes()
    table = SnapshotTable(spark, f"{resolve_work_folder(spark, work_dir)}/lookalikes")
    return table.save(with_similarity_score(neighbors).sortWithinPartitions(*LIST_KEYS))


def lookalikes_all_approx(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Find every account's approximate neighbors, using far fewer comparisons than exact search."""
    embeddings = SavedArtifacts(spark, data_dir).embeddings
    return with_similarity_score(
        ApproximateSearch.build(embeddings, k).lookalikes(embeddings)
    )


def recommend_batch_approx(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NUM_NEIGHBORS,
    refresh: bool = False,
) -> DataFrame:
    """Find approximate neighbors for requested accounts, reusing the saved index unless `refresh` is set."""
    embeddings, requests = read_tables(
        spark, data_dir, "saved_embeddings", "lookalike_requests"
    )
    embeddings = filter_valid_embeddings(embeddings)
    index_dir = f"{resolve_work_folder(spark, work_dir)}/search_index/{k}"
    search = None if refresh else ApproximateSearch.load(spark, index_dir)
    if search is None:
        search = ApproximateSearch.build(embeddings, k)
        search.save(index_dir)
    return with_similarity_score(
        search.lookalikes(semi_join_accounts(embeddings, requests))
    )


def lookalikes_new_profiles(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Find neighbors among the stored accounts for each valid line of an incoming feature file."""
    artifacts = SavedArtifacts(spark, data_dir)
    stored = artifacts.embed(first_profiles(artifacts.profiles), ["account_id"])
    incoming = artifacts.embed(artifacts.lines.good, ["line_id", "account_id"])
    neighbors = ExactSearch(filter_valid_embeddings(stored), k).lookalikes(
        filter_valid_embeddings(incoming), key="line_id"
    )
    return with_similarity_score(neighbors)


def lookalikes_same_size(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Find each account's neighbors within its company size band."""
    accounts = _embeddings_with_profile_column(
        SavedArtifacts(spark, data_dir), "company_size"
    )

    def search_band(band: str) -> DataFrame:
        neighbors = ExactSearch(
            accounts.filter(col("company_size") == band), k
        ).lookalikes()
        return with_similarity_score(neighbors).withColumn("company_size", lit(band))

    return union_all(
        run_concurrently(spark, (partial(search_band, band) for band in SIZE_BANDS))
    )


def premium_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each non-premium account's nearest premium account; high scores suggest upgrade candidates."""
    accounts = _embeddings_with_profile_column(
        SavedArtifacts(spark, data_dir), "is_premium"
    )
    search = ExactSearch(accounts.filter("is_premium = 1"), k=1)
    return with_similarity_score(
        search.lookalikes(accounts.filter("is_premium = 0")).drop("rank")
    )


def _embeddings_with_profile_column(
    artifacts: SavedArtifacts, column: str
) -> DataFrame:
    """Join valid embeddings with one column from each account's first profile."""
    profiles = first_profiles(artifacts.profiles).select("account_id", column)
    return scratch_table(artifacts.embeddings.join(profiles, "account_id"))[0]


def lookalike_lists_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the stored neighbor lists from an incoming feature file; `is_new` marks new entries."""
    artifacts = SavedArtifacts(spark, data_dir, resolve_work_folder(spark, work_dir))
    store = artifacts.embedding_store()
    upsert_batch_embeddings(artifacts, store)
    neighbors_table = UpsertTable(
        spark, f"{artifacts.work_dir}/profile_lookalikes", LIST_KEYS
    )
    neighbors = get_neighbors_with_previous_ranks(neighbors_table, store)
    return neighbors.withColumn("is_new", isnull("previous_rank")).drop("previous_rank")


def closed_account_purge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete accounts without a profile from the stored embeddings and neighbor lists.

    Refills the lists and returns them. `previous_rank` is null for replacement neighbors.
    """
    profiles, embeddings = read_tables(
        spark, data_dir, "saved_profiles", "saved_embeddings"
    )
    store_dir = f"{resolve_work_folder(spark, work_dir)}/open_accounts"
    store = UpsertTable(spark, f"{store_dir}/embeddings", ["account_id"])
    stored = store.load_or_build(lambda: embeddings)
    closed_accounts = stored.join(
        profiles.select("account_id").distinct(), "account_id", "left_anti"
    )
    batch_id = locate_table(spark, data_dir, "saved_profiles").stamp()
    store.take_delivery(batch_id, stored.filter("false"), deleted=closed_accounts)
    return get_neighbors_with_previous_ranks(
        UpsertTable(spark, f"{store_dir}/lookalikes", LIST_KEYS), store
    )

"""Incrementally refresh stored features and nearest-neighbor lists."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kinscope.operators.accounts import (
    account_summaries,
    clean_accounts,
    clean_wallets,
    most_common_company_size,
    deduplicate_accounts,
    rollup_accounts,
)
from kinscope.operators.aggregates import aggregate_by_key
from kinscope.operators.hierarchy import ROOT_ID_EXPR
from kinscope.operators.joins import (
    broadcast_if_small,
    changed_rows,
    join_many_to_one,
    semi_join_accounts,
    union_all,
)
from kinscope.operators.ranking import top_k_per_key, with_similarity_score
from kinscope.operators.search import ExactSearch
from kinscope.operators.vectors import filter_valid_embeddings
from kinscope.rules import DEFAULT_RULES, EMBEDDING_WIDTH, NUM_NEIGHBORS, FeatureRules
from kinscope.schemas import ACTIVITY_COUNTS, INVITATION_COUNTS, SOURCE_COLUMNS
from kinscope.session import run_concurrently
from kinscope.sources.deliveries import Delivery, record_batch
from kinscope.sources.saved import AppendOnlyTable, UpsertTable
from kinscope.sources.workspace import checkpointed, checkpoint_and_count, scratch_table

STATE_TABLES = ("accounts", "wallets", "totals")
LIST_KEYS = ("query_id", "rank")


class FeatureStore:
    """A feature table with one row per account, updated incrementally from source batches.

    Each batch is aggregated to per-account totals once, at ingestion. Later refreshes read those
    totals instead of the raw payments, logins and activity, and rebuild only the account families
    affected by the batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: FeatureRules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.options = options
        self.features = UpsertTable(spark, f"{folder}/features", ["account_id"])
        self._ledgers = {
            name: AppendOnlyTable(spark, f"{folder}/{name}") for name in STATE_TABLES
        }

    def catch_up(self, data_dir: str, cutoff: datetime | None = None) -> None:
        """Ingest data added to `data_dir` since the last call, excluding rows at or after `cutoff`.

        Normally only new files are read. If an ingested file was rewritten or removed, or `cutoff`
        is set, all files are reprocessed.
        """
        batch = Delivery.of(self.spark, data_dir)._replace(
            cutoff=cutoff and cutoff.isoformat()
        )
        batch_number, previous_batch = record_batch(
            self.spark, f"{self.folder}/deliveries", batch
        )
        if self.features.holds(f"files{batch_number}"):
            return
        extends_previous = self.features.holds(
            f"files{batch_number - 1}"
        ) and batch.extends(previous_batch)
        is_incremental = extends_previous and not cutoff
        sources = batch.rows(
            self.spark, data_dir, since=previous_batch if is_incremental else None
        )
        self.apply(f"files{batch_number}", sources, restate=not is_incremental)

    def apply(
        self, batch_id: str, sources: Mapping[str, DataFrame], restate: bool = False
    ) -> None:
        """Merge new rows from the seven source tables and upsert the accounts that changed.

        Idempotent per `batch_id`, including retries after an interrupted run. With `restate`, the
        batch replaces all previously ingested rows.
        """
        if self.features.holds(batch_id):
            return
        summaries = account_summaries(
            sources, replace(self.options, invitation_join="outer")
        )
        new_rows = {
            "accounts": sources["accounts"].select(*SOURCE_COLUMNS["accounts"]),
            "wallets": sources["wallets"].select(*SOURCE_COLUMNS["wallets"]),
            "totals": _aggregate_by_account(union_all(summaries)),
        }
        appends = (
            partial(self._ledgers[n].append, new_rows[n], batch_id, restate)
            for n in STATE_TABLES
        )
        run_concurrently(self.spark, appends)
        state_dfs = [table.load() for table in self._ledgers.values()]
        all_accounts = state_dfs[0]
        if not self.features.exists():
            self.features.upsert(self._build(all_accounts, *state_dfs), batch_id)
            return
        if not restate:
            affected_ids = broadcast_if_small(
                *checkpoint_and_count(self._touched_families(all_accounts))
            )
            state_dfs = [
                df.join(affected_ids, "account_id", "left_semi") for df in state_dfs
            ]
        stored = self.features.load()
        current, count = scratch_table(self._build(all_accounts, *state_dfs))
        ids = broadcast_if_small(current.select("account_id"), count)
        changed = changed_rows(
            stored.join(ids, "account_id", "left_semi"), current, ["account_id"]
        )
        deleted = stored.join(ids, "account_id", "left_anti") if restate else None
        self.features.upsert(changed, batch_id, deleted)

    def _touched_families(self, accounts: DataFrame) -> DataFrame:
        """Return the ids of all accounts in the families that unmerged batches may affect."""
        merged_labels = {version.label for version in self.features.versions()}
        pending = {
            name: table.rows_of(
                [v for v in table.versions() if v.label not in merged_labels]
            )
            for name, table in self._ledgers.items()
        }
        id_dfs = [df.select("account_id") for df in pending.values()]
        table = self._ledgers["accounts"]
        previous = table.load(
            max(v.number for v in table.versions() if v.label in merged_labels)
        )
        if (
            most_common_company_size(previous).first()
            != most_common_company_size(accounts).first()
        ):
            id_dfs.append(
                accounts.filter("coalesce(company_size, '') = ''").select("account_id")
            )
        affected_ids, count = checkpoint_and_count(union_all(id_dfs).distinct())
        account_roots = accounts.selectExpr("account_id", f"{ROOT_ID_EXPR} AS head")
        affected_roots = account_roots.join(
            broadcast_if_small(affected_ids, count), "account_id"
        ).select("head")
        return join_many_to_one(
            account_roots, affected_roots.distinct(), "head", max_keys=count
        ).drop("head")

    def _build(
        self,
        all_accounts: DataFrame,
        accounts: DataFrame,
        wallets: DataFrame,
        partial_totals: DataFrame,
    ) -> DataFrame:
        totals = _aggregate_by_account(partial_totals)
        if self.options.invitation_join == "left":
            has_recordings = col("recorded_interview_count") > 0
            totals = totals.withColumns(
                {n: when(has_recordings, col(n)) for n in INVITATION_COUNTS}
            )
        wallets = clean_wallets(wallets, self.options.clamp_negative)
        accounts = clean_accounts(accounts, all_accounts)
        return deduplicate_accounts(
            rollup_accounts(accounts, wallets, [totals], self.options)
        )


def _aggregate_by_account(totals: DataFrame) -> DataFrame:
    """Combine partial totals into one row per account."""
    sum_columns = ("subscription_sum", "subscription_count", *ACTIVITY_COUNTS)
    aggregations = {
        **{name: F.sum(name) for name in sum_columns},
        "latest_login": F.max("latest_login"),
    }
    return aggregate_by_key(totals, "account_id", aggregations)


def refresh_neighbors(
    neighbors: UpsertTable,
    embeddings: UpsertTable,
    k: int = NUM_NEIGHBORS,
    width: int = EMBEDDING_WIDTH,
    version: int | None = None,
) -> None:
    """Update `neighbors` to match a fresh search of `embeddings`, writing only the differences.

    Each write is labeled with the embeddings version it reflects, so no change is missed,
    whichever job made it. Each changed account invalidates its own list and about `k` others.
    If that covers most lists, all are recomputed. If `version` is set, refresh only up to it.
    """
    version = version or embeddings.versions()[-1].number
    synced_version = int(neighbors.versions()[-1].label) if neighbors.exists() else 0
    if synced_version >= version:
        return
    search = ExactSearch(
        filter_valid_embeddings(embeddings.load(version), width), k, width
    )
    if not synced_version:
        neighbors.upsert(search.lookalikes(), str(version))
        return
    stored = neighbors.load()
    changed_ids = embeddings.keys_written_since(synced_version, version)
    is_incremental = changed_ids.count() * (k + 1) < search.count
    current = checkpointed(
        _recompute_affected_neighbors(stored, search, changed_ids)
        if is_incremental
        else search.lookalikes()
    )
    deleted = stored.join(current, list(LIST_KEYS), "left_anti")
    neighbors.upsert(
        changed_rows(stored, current, LIST_KEYS), str(version), deleted=deleted
    )


def get_neighbors_with_previous_ranks(
    neighbors: UpsertTable, embeddings: UpsertTable
) -> DataFrame:
    """Refresh and return the neighbors, with `previous_rank` from before the last embeddings write.

    Both states are persisted versions, so a retry after a failure at any step gives the same result.
    """
    previous_version = embeddings.versions()[-2].number
    refresh_neighbors(neighbors, embeddings, version=previous_version)
    refresh_neighbors(neighbors, embeddings)
    previous = neighbors.load(
        max(v.number for v in neighbors.versions() if int(v.label) <= previous_version)
    )
    previous_ranks = previous.selectExpr(
        "query_id", "account_id", "rank AS previous_rank"
    )
    current = with_similarity_score(neighbors.load())
    return current.join(previous_ranks, ["query_id", "account_id"], "left").select(
        *current.columns, "previous_rank"
    )


def _recompute_affected_neighbors(
    stored: DataFrame, search: ExactSearch, changed_ids: DataFrame
) -> DataFrame:
    """Recompute the neighbor lists that belong to or contain a changed or deleted account.

    Every other list still holds the top matches among the unchanged accounts, so its query only
    needs to be scored against the changed ones.
    """
    query_ids = stored.filter("rank = 1").selectExpr("query_id AS account_id")
    deleted_ids = query_ids.join(search.candidates, "account_id", "left_anti")
    changed_ids, count = checkpoint_and_count(changed_ids.union(deleted_ids).distinct())
    stale_matches = join_many_to_one(stored, changed_ids, "account_id", max_keys=count)
    stale_ids = checkpointed(
        changed_ids.union(stale_matches.select("query_id")).distinct()
    )

    incremental_search = ExactSearch(
        semi_join_accounts(search.candidates, changed_ids), search.k, search.width
    )
    new_matches = incremental_search.lookalikes(
        search.candidates.join(stale_ids, "account_id", "left_anti")
    )
    valid_matches = stored.join(stale_ids.toDF("query_id"), "query_id", "left_anti")
    reranked = top_k_per_key(
        valid_matches.unionByName(new_matches), "query_id", search.k
    )
    return search.for_accounts(stale_ids).unionByName(reranked)

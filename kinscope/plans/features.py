"""Jobs that build the feature table and its underlying per-account aggregates."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from kinscope.operators import accounts
from kinscope.operators.filters import verified_roots
from kinscope.operators.joins import compare_by_key, outer_join_counts
from kinscope.operators.refresh import FeatureStore
from kinscope.rules import AS_OF, VARIANT_RULES, FeatureRules
from kinscope.sources.feature_files import SavedFeatureFile
from kinscope.sources.saved import DatePartitionedTable
from kinscope.sources.tables import read_sources, read_table, read_tables
from kinscope.sources.workspace import compute_fingerprint, resolve_work_folder

REFRESH_CUTOFF = datetime(2024, 5, 1)
BACKFILL_MONTHS = 12


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verified accounts with numeric flags, sub-account counts and imputed company sizes."""
    return accounts.clean_accounts(read_table(spark, data_dir, "accounts"))


def clean_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wallet rows with a non-negative balance and a numeric `is_unlimited` flag."""
    return accounts.clean_wallets(
        read_table(spark, data_dir, "wallets", also=["wallet_id"])
    )


def subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's payment count and total in the base currency."""
    return accounts.summarize_subscriptions(
        read_table(spark, data_dir, "subscriptions")
    )


def login_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the days since each account's latest login and the corresponding recency bucket."""
    return accounts.login_recency(read_table(spark, data_dir, "logins"), as_of)


def invitation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded, live, open and completed interview invitations per account."""
    return accounts.summarize_invitations(read_table(spark, data_dir, "invitations"))


def kit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assessment kits per account."""
    return accounts.kit_counts(read_table(spark, data_dir, "kits"))


def job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job postings per account."""
    return accounts.job_counts(read_table(spark, data_dir, "job_postings"))


def kit_and_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kits and job postings for every account that has either."""
    kits, postings = read_tables(spark, data_dir, "kits", "job_postings")
    counts = [accounts.kit_counts(kits), accounts.job_counts(postings)]
    return outer_join_counts(counts, "account_id")


def merged_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each verified account's metrics before null filling and rollup."""
    return accounts.merge_accounts(read_sources(spark, data_dir), FeatureRules(as_of))


def get_feature_file(
    spark: SparkSession, work_dir: str, options: FeatureRules
) -> SavedFeatureFile:
    """Return the feature file keyed by the rule set, including its as-of timestamp."""
    return SavedFeatureFile(
        spark, f"{work_dir}/features/{compute_fingerprint(options)}"
    )


def get_or_build_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    options: FeatureRules,
    refresh: bool = False,
) -> SavedFeatureFile:
    """Return the rule set's feature file, building it if missing, incomplete or `refresh` is set."""
    feature_file = get_feature_file(spark, work_dir, options)
    if refresh or not feature_file.exists():
        feature_file.save(
            accounts.account_features(read_sources(spark, data_dir), options)
        )
    return feature_file


def account_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = AS_OF,
    refresh: bool = False,
) -> DataFrame:
    """Return the feature table for verified root accounts, persisted as CSV."""
    output_dir = resolve_work_folder(spark, work_dir)
    return get_or_build_features(
        spark, data_dir, output_dir, FeatureRules(as_of), refresh
    ).load()


def account_features_variant(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = AS_OF,
    refresh: bool = False,
) -> DataFrame:
    """Return the feature table built with the variant rules.

    Negative balances are kept, and invitations count only for accounts with recorded interviews.
    """
    options = replace(VARIANT_RULES, as_of=as_of)
    return get_or_build_features(
        spark, data_dir, resolve_work_folder(spark, work_dir), options, refresh
    ).load()


def rollup_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the feature table with sub-account logins also rolled up to their root."""
    options = FeatureRules(as_of, inherit_child_login=True)
    return accounts.account_features(read_sources(spark, data_dir), options)


def account_features_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = AS_OF,
    cutoff: datetime = REFRESH_CUTOFF,
) -> DataFrame:
    """Incrementally update the stored features with source rows added since the last run.

    The first run builds an initial snapshot from rows before `cutoff`, then applies later rows as
    an incremental batch. Returns the table, with each account's status for the latest batch in `change`.
    """
    store_dir = f"{resolve_work_folder(spark, work_dir)}/feature_store/{compute_fingerprint(as_of)}"
    store = FeatureStore(spark, store_dir, FeatureRules(as_of))
    if not store.features.exists():
        store.catch_up(data_dir, cutoff)
    store.catch_up(data_dir)
    previous_features = store.features.load(
        through=store.features.versions()[-2].number
    )
    return compare_by_key(previous_features, store.features.load(), ["account_id"])


def login_recency_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill login recency snapshots for verified root accounts, partitioned by date.

    `dates` defaults to the first day of each of the last twelve months. Existing partitions for
    other dates are left unchanged.
    """
    end_month = AS_OF.year * 12 + AS_OF.month
    dates = dates or [
        date(n // 12, n % 12 + 1, 1)
        for n in range(end_month - BACKFILL_MONTHS, end_month)
    ]
    accounts_df, logins_df = read_tables(spark, data_dir, "accounts", "logins")
    table = DatePartitionedTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/login_recency", "as_of"
    )
    table.replace_dates(
        accounts.recency_snapshots(verified_roots(accounts_df), logins_df, dates)
    )
    return table.load()

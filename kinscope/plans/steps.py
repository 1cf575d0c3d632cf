"""Individual pipeline transformations, each run in isolation on a full table.

Use these to debug an unexpected value in the feature table or a look-alike list. Each shows the
output of one transformation, usually alongside the raw value.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from kinscope import rules
from kinscope.functions import cleaning, money, recency
from kinscope.operators import (
    accounts,
    aggregates,
    autoencoder,
    filters,
    hierarchy,
    joins,
    preprocessing,
    recommend,
)
from kinscope.operators.ranking import with_similarity_score
from kinscope.operators.vectors import explode_vector
from kinscope.plans.book import SavedArtifacts
from kinscope.plans.families import verified_activity
from kinscope.plans.lookalikes import EXAMPLE_ACCOUNT
from kinscope.rules import AS_OF, NUM_NEIGHBORS
from kinscope.schemas import (
    ACTIVITY_COUNTS,
    COUNT_COLUMNS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    RECENCY_COLUMN,
    SIZE_COLUMN,
)
from kinscope.sources import saved
from kinscope.sources.tables import read_table, read_tables
from kinscope.sources.workspace import resolve_work_folder


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select parent links as (child_id, parent_id) without reading the other account columns."""
    column_mapping = {"account_id": "child_id", "parent_id": "parent_id"}
    return filters.project_columns(
        read_table(spark, data_dir, "accounts"), column_mapping
    )


def filter_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of verified accounts."""
    return filters.filter_verified(read_table(spark, data_dir, "accounts"))


def filter_code_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invitations for recorded or live interviews."""
    invitations = read_table(spark, data_dir, "invitations", also=["invitation_id"])
    modes = [rules.MODE_RECORDED, rules.MODE_LIVE]
    return filters.filter_code_in(invitations, "interview_mode", modes)


def filter_code_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invitations that count as completed, including those with a null status."""
    invitations = read_table(spark, data_dir, "invitations", also=["invitation_id"])
    return filters.filter_code_not_in(
        invitations, "interview_status", [rules.STAGE_INVITED]
    )


def filter_hierarchy_level(
    spark: SparkSession, data_dir: str, roots: bool = False
) -> DataFrame:
    """Return non-root accounts (including those with a null parent), or roots if `roots` is True."""
    return filters.filter_hierarchy_level(
        read_table(spark, data_dir, "accounts"), roots
    )


def lookup_account(
    spark: SparkSession, data_dir: str, account_id: int = EXAMPLE_ACCOUNT
) -> DataFrame:
    """Return an account's saved profiles for comparison with those of its look-alikes."""
    return filters.lookup_account(
        read_table(spark, data_dir, "saved_profiles"), account_id
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with empty strings replaced by null."""
    accounts_df = read_table(spark, data_dir, "accounts")
    string_columns = [name for name, dtype in accounts_df.dtypes if dtype == "string"]
    return accounts_df.withColumns(
        {name: cleaning.blank_to_null(col(name)) for name in string_columns}
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's raw amount and parsed `balance`, which is null if not numeric."""
    wallets = read_table(spark, data_dir, "wallets", also=["wallet_id"])
    balance = cleaning.coerce_numeric(col("wallet_amount"))
    return wallets.select("wallet_id", "wallet_amount", balance.alias("balance"))


def clamp_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's balance and its value `clamped` to a minimum of 0."""
    clamped = cleaning.clamp_non_negative(col("balance"))
    return coerce_numeric(spark, data_dir).withColumn("clamped", clamped)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's balance and its value `rounded` half-even to one decimal place."""
    rounded = money.round_half_even(col("balance"), 1)
    return coerce_numeric(spark, data_dir).withColumn("rounded", rounded)


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's raw `is_premium` value and the truncated integer `flag`."""
    flag = cleaning.truncate_to_int(cleaning.coerce_numeric(col("is_premium")))
    accounts_df = read_table(spark, data_dir, "accounts")
    return accounts_df.select("account_id", "is_premium", flag.alias("flag"))


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's raw and recoded subscription status (STATUS_LAPSED to STATUS_NONE)."""
    status_code = cleaning.coerce_numeric(col("subscription_status"))
    status = cleaning.recode_values(
        status_code, {rules.STATUS_LAPSED: rules.STATUS_NONE}
    )
    accounts_df = read_table(spark, data_dir, "accounts")
    return accounts_df.select(
        "account_id", "subscription_status", status.alias("status")
    )


def convert_currency(
    spark: SparkSession, data_dir: str, rate: float = rules.EXCHANGE_RATE
) -> DataFrame:
    """Return each payment with its `base_amount` in the base currency, as used in account totals."""
    payments = read_table(spark, data_dir, "subscriptions", also=["payment_id"])
    amount_tenths = money.payment_to_tenths(
        col("subscription_amount"), col("currency"), rate
    )
    return payments.withColumn("base_amount", amount_tenths / 10)


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login with its parsed `login_time`, which is null for invalid timestamps."""
    logins = read_table(spark, data_dir, "logins", also=["login_id"])
    return logins.withColumn("login_time", recency.coerce_timestamp(col("last_login")))


def days_since(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the whole `days` since each login, negative for logins after `as_of`."""
    days = recency.days_since(col("login_time"), recency.timestamp_ntz_literal(as_of))
    return coerce_timestamp(spark, data_dir).select(
        "login_id", "account_id", days.alias("days")
    )


def recency_bucket(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the days since each login and the corresponding recency `bucket`."""
    bucket = recency.recency_bucket(col("days"))
    return days_since(spark, data_dir, as_of).withColumn("bucket", bucket)


def min_by_key(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the `days` since each account's most recent login."""
    login_ages = days_since(spark, data_dir, as_of)
    return aggregates.min_by_key(login_ages, "account_id", col("days"), "days")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's `wallet_rows`, which determines its fan-out in the feature table."""
    wallets = read_table(spark, data_dir, "wallets")
    return aggregates.count_by_key(wallets, "account_id", "wallet_rows")


def sum_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `base_total` and number of `payments` for each non-null currency."""
    payments = read_table(spark, data_dir, "subscriptions")
    amount_tenths = money.payment_to_tenths(col("subscription_amount"), col("currency"))
    totals = aggregates.sum_count_by_key(
        payments, "currency", amount_tenths, "tenths", "payments"
    )
    return totals.selectExpr("currency", "tenths / 10 AS base_total", "payments")


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four invitation counts, grouped by raw invitation status."""
    invitations = read_table(spark, data_dir, "invitations")
    return aggregates.conditional_counts(
        invitations, "interview_status", accounts.invitation_predicates()
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verified accounts per parent ID, including parent ID 0."""
    return aggregates.value_counts(filter_verified(spark, data_dir), "parent_id")


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent company size of verified accounts, used to impute missing sizes."""
    return aggregates.column_mode(
        filters.filter_verified(blank_to_null(spark, data_dir)), SIZE_COLUMN
    )


def attach_child_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified account with its number of verified sub-accounts."""
    parent_links = filter_verified(spark, data_dir).select("account_id", "parent_id")
    return hierarchy.attach_child_count(parent_links)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified account's own activity counts, filling missing counts with 0."""
    defaults = dict.fromkeys(ACTIVITY_COUNTS, 0)
    return filters.fill_defaults(verified_activity(spark, data_dir), defaults)


def child_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum verified sub-account activity by parent, including non-root parents."""
    return hierarchy.sum_children_by_parent(
        fill_defaults(spark, data_dir), ACTIVITY_COUNTS
    )


def anchored_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the six activity counts, keeping only accounts with recorded interviews."""
    invitations, kits, jobs = read_tables(
        spark, data_dir, "invitations", "kits", "job_postings"
    )
    invitation_counts = accounts.summarize_invitations(
        invitations, invitation_join="left"
    )
    counts = [invitation_counts, accounts.kit_counts(kits), accounts.job_counts(jobs)]
    return joins.left_join_counts(counts, "account_id")


def materialize_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Materialize the first saved profile per account, reusing the table on later calls."""

    def build_first_profiles() -> DataFrame:
        return accounts.first_profiles(read_table(spark, data_dir, "saved_profiles"))

    return saved.materialize_table(
        spark,
        f"{resolve_work_folder(spark, work_dir)}/first_profiles",
        build_first_profiles,
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's company size and recency bucket, imputing missing values with the mode."""
    artifacts = SavedArtifacts(spark, data_dir)
    return preprocessing.impute_mode(artifacts.profiles, artifacts.stats).select(
        "profile_id", SIZE_COLUMN, RECENCY_COLUMN
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's twelve numeric model features, imputing missing values with the mean."""
    artifacts = SavedArtifacts(spark, data_dir)
    return preprocessing.impute_mean(artifacts.profiles, artifacts.stats).select(
        "profile_id", *NUMERIC_COLUMNS
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each valid incoming record's recency bucket, without imputation.

    Buckets not seen during fitting are encoded as all zeros.
    """
    artifacts = SavedArtifacts(spark, data_dir)
    indicators = array(
        *preprocessing.one_hot_encode(
            RECENCY_COLUMN, preprocessing.get_fitted_buckets(artifacts.stats)
        )
    )
    return artifacts.lines.good.select(
        "line_id", RECENCY_COLUMN, indicators.alias("recency_slots")
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's raw company size and ordinal `size_code` (-1 if no band matches)."""
    size_code = preprocessing.ordinal_encode(SIZE_COLUMN).alias("size_code")
    return read_table(spark, data_dir, "accounts").select(
        "account_id", SIZE_COLUMN, size_code
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of each profile's seven count features."""
    artifacts = SavedArtifacts(spark, data_dir)
    imputed = preprocessing.impute_mean(
        artifacts.profiles, artifacts.stats, COUNT_COLUMNS
    )
    return preprocessing.standard_scale(imputed, artifacts.stats).select(
        "profile_id", *COUNT_COLUMNS
    )


def log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of each profile's two log-transformed monetary features."""
    artifacts = SavedArtifacts(spark, data_dir)
    imputed = preprocessing.impute_mean(
        artifacts.profiles, artifacts.stats, MONEY_COLUMNS
    )
    return preprocessing.log_scale(imputed, artifacts.stats).select(
        "profile_id", *MONEY_COLUMNS
    )


def encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's unnormalized latent vector from the saved model, one row per slot."""
    artifacts = SavedArtifacts(spark, data_dir)
    latent_vectors = autoencoder.encode_rows(
        artifacts.model_inputs(artifacts.profiles, ["profile_id"]), artifacts.model
    )
    return explode_vector(latent_vectors, "code")


def cosine_scores(
    spark: SparkSession, data_dir: str, account_id: int = EXAMPLE_ACCOUNT
) -> DataFrame:
    """Return an account's unrounded cosine similarity to each searchable account, including itself."""
    return recommend.cosine_scores(
        read_table(spark, data_dir, "saved_embeddings"), account_id
    )


def top_k_others(
    spark: SparkSession,
    data_dir: str,
    account_id: int = EXAMPLE_ACCOUNT,
    k: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Return an account's `k` nearest neighbors by embedding, including those without a profile."""
    scores = cosine_scores(spark, data_dir, account_id)
    return with_similarity_score(recommend.top_k_others(scores, account_id, k))

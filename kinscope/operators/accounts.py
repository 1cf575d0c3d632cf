"""Build the feature table from the seven raw source tables.

Every large table is aggregated to one row per account before joining, and the resulting
summaries are co-partitioned by `account_id`.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    least,
    posexplode,
    zeroifnull,
)

from kinscope import rules
from kinscope.functions.cleaning import (
    blank_to_null,
    clamp_non_negative,
    code_in,
    code_not_in,
    coerce_numeric,
    recode_values,
    truncate_to_int,
)
from kinscope.functions.money import payment_to_tenths, round_half_even
from kinscope.functions.recency import (
    coerce_timestamp,
    days_since,
    timestamp_ntz_literal,
    recency_bucket,
)
from kinscope.operators.aggregates import (
    aggregate_by_key,
    column_mode,
    conditional_counts,
    count_by_key,
    first_by_key,
    min_by_key,
    sum_count_by_key,
)
from kinscope.operators.filters import fill_defaults, filter_verified, sub_accounts
from kinscope.operators.hierarchy import add_child_totals, attach_child_count
from kinscope.operators.joins import join_many_to_one, left_join_all
from kinscope.rules import DEFAULT_RULES, FeatureRules
from kinscope.schemas import (
    ACTIVITY_COUNTS,
    FEATURE_COLUMNS,
    FEATURE_TABLE,
    MONEY_COLUMNS,
)

# Default feature values for accounts with no wallet, payments or valid login.
FEATURE_DEFAULTS = {
    "wallet_amount": 0.0,
    "is_unlimited": 0,
    "subscription_sum": 0.0,
    "subscription_count": 0,
    "since_last_login": rules.OLDEST_RECENCY_BUCKET,
}


def most_common_company_size(accounts: DataFrame) -> DataFrame:
    """Return one row with the most common company size of verified accounts, or none if all are blank."""
    sizes = filter_verified(accounts).select(
        blank_to_null(col("company_size")).alias("size")
    )
    return column_mode(sizes, "size")


def clean_accounts(
    accounts: DataFrame, population: DataFrame | None = None
) -> DataFrame:
    """Return verified accounts with numeric flags, a sub-account count and an imputed company size.

    Lapsed subscriptions are treated as no subscription. Blank sizes are imputed with the mode;
    if `accounts` is a subset, pass `population` to compute the mode over the full dataset.
    """
    size = blank_to_null(col("company_size"))
    verified = (
        filter_verified(accounts).drop("verified").withColumn("company_size", size)
    )
    size_mode = most_common_company_size(
        accounts if population is None else population
    ).scalar()
    status = coerce_numeric(col("subscription_status"))
    recoded_status = recode_values(status, {rules.STATUS_LAPSED: rules.STATUS_NONE})
    cleaned_columns = {
        "is_premium": truncate_to_int(coerce_numeric(col("is_premium"))),
        "subscription_status": truncate_to_int(recoded_status),
        "company_size": coalesce("company_size", size_mode),
    }
    cleaned = attach_child_count(verified).withColumns(cleaned_columns)
    return cleaned.select("account_id", "parent_id", *cleaned_columns, "sub_user")


def clean_wallets(wallets: DataFrame, clamp_negative: bool = True) -> DataFrame:
    """Cast wallet balances and flags to numbers, replacing unparseable values with 0."""
    balance = coerce_numeric(col("wallet_amount"))
    return wallets.withColumns(
        {
            "wallet_amount": (clamp_non_negative if clamp_negative else zeroifnull)(
                balance
            ),
            "is_unlimited": truncate_to_int(coerce_numeric(col("is_unlimited"))),
        }
    )


def summarize_subscriptions(
    subscriptions: DataFrame, exchange_rate: float = rules.EXCHANGE_RATE
) -> DataFrame:
    """Sum and count payments per account, converting and rounding each payment before summing."""
    tenths = payment_to_tenths(
        col("subscription_amount"), col("currency"), exchange_rate
    )
    totals = sum_count_by_key(
        subscriptions, "account_id", tenths, "tenths", "subscription_count"
    )
    return totals.selectExpr(
        "account_id", "tenths / 10 AS subscription_sum", "subscription_count"
    )


def latest_logins(logins: DataFrame) -> DataFrame:
    """Return each account's `latest_login`, which is null if none of its timestamps can be parsed."""
    latest = F.max(coerce_timestamp(col("last_login")))
    return aggregate_by_key(logins, "account_id", {"latest_login": latest})


def with_recency(df: DataFrame, as_of: Column) -> DataFrame:
    """Add `days_since_login` and its bucket `since_last_login`, measured from `latest_login`."""
    with_days = df.withColumn(
        "days_since_login", days_since(col("latest_login"), as_of)
    )
    return with_days.withColumn(
        "since_last_login", recency_bucket(col("days_since_login"))
    )


def login_recency(logins: DataFrame, as_of: datetime = rules.AS_OF) -> DataFrame:
    """Compute and bucket the days since each account's latest login; null if it is after `as_of`."""
    return with_recency(latest_logins(logins), timestamp_ntz_literal(as_of)).drop(
        "latest_login"
    )


def recency_snapshots(
    accounts: DataFrame, logins: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute each account's point-in-time login recency at the start of each `as_of` date.

    All dates are computed in a single scan that still shuffles only one row per account.
    """
    snapshot_dates = sorted(set(dates))
    cutoffs = array(
        *(
            timestamp_ntz_literal(datetime.combine(day, time()))
            for day in snapshot_dates
        )
    )
    parsed_logins = logins.withColumns(
        {"at": coerce_timestamp(col("last_login")), "limits": cutoffs}
    )
    latest_sql = ", ".join(
        f"max(at) FILTER (WHERE at <= limits[{i}])" for i in range(len(snapshot_dates))
    )
    latest = aggregate_by_key(
        parsed_logins, "account_id", {"latest": expr(f"array({latest_sql})")}
    )
    snapshots = (
        accounts.join(latest, "account_id", "left")
        .select("*", posexplode(cutoffs).alias("place", "midnight"))
        .selectExpr("account_id", "midnight", "latest[place] AS latest_login")
    )
    return with_recency(snapshots, col("midnight")).selectExpr(
        "date(midnight) AS as_of",
        "account_id",
        "days_since_login",
        f"coalesce(since_last_login, {rules.OLDEST_RECENCY_BUCKET}) AS since_last_login",
    )


def invitation_predicates() -> dict[str, Column]:
    """Return the predicate for each invitation count. Any status other than invited counts as done."""
    mode = col("interview_mode")
    stage = col("interview_status")
    return {
        "recorded_interview_count": code_in(mode, [rules.MODE_RECORDED]),
        "live_interview_count": code_in(mode, [rules.MODE_LIVE]),
        "invites_count": code_in(stage, [rules.STAGE_INVITED]),
        "interview_done": code_not_in(stage, [rules.STAGE_INVITED]),
    }


def summarize_invitations(
    invitations: DataFrame, invitation_join: str = "outer"
) -> DataFrame:
    """Compute four invitation counts per account; "left" keeps only accounts with a recorded interview."""
    counts = conditional_counts(invitations, "account_id", invitation_predicates())
    return (
        counts.filter("recorded_interview_count > 0")
        if invitation_join == "left"
        else counts
    )


def kit_counts(kits: DataFrame) -> DataFrame:
    """Count assessment kits per account."""
    return count_by_key(kits, "account_id", "pre_recorded_kit_counts")


def job_counts(job_postings: DataFrame) -> DataFrame:
    """Count job postings per account."""
    return count_by_key(job_postings, "account_id", "jobs_posted")


def account_summaries(
    sources: Mapping[str, DataFrame], options: FeatureRules = DEFAULT_RULES
) -> list[DataFrame]:
    """Aggregate payments, invitations, kits, job postings and logins to one row per account each."""
    return [
        summarize_subscriptions(sources["subscriptions"], options.exchange_rate),
        summarize_invitations(sources["invitations"], options.invitation_join),
        kit_counts(sources["kits"]),
        job_counts(sources["job_postings"]),
        latest_logins(sources["logins"]),
    ]


def merge_accounts(
    sources: Mapping[str, DataFrame], options: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Join verified accounts to their own metrics, once per wallet row. Unmatched metrics are null."""
    summaries = account_summaries(sources, options)
    metrics = left_join_all(
        clean_accounts(sources["accounts"]), summaries, "account_id"
    )
    wallets = clean_wallets(sources["wallets"], options.clamp_negative)
    merged = _join_wallets(
        with_recency(metrics, timestamp_ntz_literal(options.as_of)), wallets
    )
    return merged.select("account_id", "parent_id", *FEATURE_COLUMNS)


def rollup_accounts(
    accounts: DataFrame,
    wallets: DataFrame,
    summaries: Sequence[DataFrame],
    options: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the feature table from cleaned accounts, cleaned wallets and per-account summaries.

    Activity counts roll up from direct children to their root; monetary columns do not. Wallet rows
    fan out: a root appears once per wallet row, and a child is counted once per wallet row.
    """
    wallet_counts = count_by_key(wallets, "account_id", "wallet_rows")
    metrics = left_join_all(accounts, [*summaries, wallet_counts], "account_id")
    metrics = with_recency(metrics, timestamp_ntz_literal(options.as_of))
    # Recomputing the child count here lets Spark prune the upstream scan and join that produced it.
    roots = add_child_totals(
        metrics, ACTIVITY_COUNTS, "coalesce(wallet_rows, 1)", "sub_user"
    )
    if options.inherit_child_login:
        bucket = col("since_last_login")
        child_recency = min_by_key(
            sub_accounts(metrics), "parent_id", bucket, "child_bucket"
        )
        roots = roots.join(
            child_recency.toDF("account_id", "child_bucket"), "account_id", "left"
        )
        roots = roots.withColumn("since_last_login", least(bucket, "child_bucket"))
    features = _join_wallets(roots.drop("wallet_rows"), wallets).select(*FEATURE_TABLE)
    rounded_amounts = {name: round_half_even(col(name), 1) for name in MONEY_COLUMNS}
    return fill_defaults(features, FEATURE_DEFAULTS).withColumns(rounded_amounts)


def account_features(
    sources: Mapping[str, DataFrame], options: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature table for verified root accounts from the seven source tables, keyed by name."""
    return rollup_accounts(
        clean_accounts(sources["accounts"]),
        clean_wallets(sources["wallets"], options.clamp_negative),
        account_summaries(sources, options),
        options,
    )


def deduplicate_accounts(features: DataFrame) -> DataFrame:
    """Keep the feature row with the highest wallet balance for each account."""
    return first_by_key(
        features, "account_id", desc("wallet_amount"), desc("is_unlimited")
    )


def first_profiles(profiles: DataFrame) -> DataFrame:
    """Keep each account's first saved profile, in file order."""
    return first_by_key(profiles, "account_id", "profile_id").drop("profile_id")


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Keep the input line with the highest `line_id` for each account."""
    return first_by_key(lines, "account_id", desc("line_id"))


def _join_wallets(accounts: DataFrame, wallets: DataFrame) -> DataFrame:
    keyed_wallets = wallets.filter("account_id IS NOT NULL")
    balances = keyed_wallets.select("account_id", "wallet_amount", "is_unlimited")
    return join_many_to_one(balances, accounts, "account_id", "right")

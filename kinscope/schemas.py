"""Schemas of the input tables and the feature table, as mappings of column name to SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

FEATURE_TABLE: Schema = {
    "account_id": "bigint",
    "is_premium": "int",
    "subscription_status": "int",
    "company_size": "string",
    "sub_user": "bigint",
    "wallet_amount": "double",
    "is_unlimited": "int",
    "subscription_sum": "double",
    "subscription_count": "bigint",
    "recorded_interview_count": "bigint",
    "live_interview_count": "bigint",
    "invites_count": "bigint",
    "interview_done": "bigint",
    "pre_recorded_kit_counts": "bigint",
    "jobs_posted": "bigint",
    "since_last_login": "int",
}
FEATURE_COLUMNS = tuple(name for name in FEATURE_TABLE if name != "account_id")
INVITATION_COUNTS = (
    "recorded_interview_count",
    "live_interview_count",
    "invites_count",
    "interview_done",
)
ACTIVITY_COUNTS = (*INVITATION_COUNTS, "pre_recorded_kit_counts", "jobs_posted")

# Feature vector layout, in slot order: one-hot recency bucket, ordinal-encoded size band,
# unscaled flags, standardized counts, and standardized log-transformed monetary amounts.
RECENCY_COLUMN = "since_last_login"
SIZE_COLUMN = "company_size"
FLAG_COLUMNS = ("is_premium", "is_unlimited", "subscription_status")
COUNT_COLUMNS = (
    "sub_user",
    "subscription_count",
    "live_interview_count",
    "interview_done",
    "pre_recorded_kit_counts",
    "invites_count",
    "jobs_posted",
)
MONEY_COLUMNS = ("subscription_sum", "wallet_amount")
NUMERIC_COLUMNS = (*FLAG_COLUMNS, *COUNT_COLUMNS, *MONEY_COLUMNS)

# The first column of each table is its row ID.
TABLES: Mapping[str, Schema] = {
    "accounts": {
        "account_id": "bigint",
        "verified": "string",
        "parent_id": "bigint",
        "is_premium": "string",
        "subscription_status": "string",
        "company_size": "string",
        "created_at": "timestamp_ntz",
    },
    "wallets": {
        "wallet_id": "bigint",
        "account_id": "bigint",
        "wallet_amount": "string",
        "is_unlimited": "string",
    },
    "subscriptions": {
        "payment_id": "bigint",
        "account_id": "bigint",
        "subscription_amount": "string",
        "currency": "int",
        "created_at": "timestamp_ntz",
    },
    "logins": {"login_id": "bigint", "account_id": "bigint", "last_login": "string"},
    "invitations": {
        "invitation_id": "bigint",
        "account_id": "bigint",
        "interview_mode": "string",
        "interview_status": "string",
        "created_at": "timestamp_ntz",
    },
    "kits": {"kit_id": "bigint", "account_id": "bigint", "created_at": "timestamp_ntz"},
    "job_postings": {
        "posting_id": "bigint",
        "account_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    "lookalike_requests": {"request_id": "bigint", "account_id": "bigint"},
    "saved_profiles": {"profile_id": "bigint", **FEATURE_TABLE},
    "saved_embeddings": {"account_id": "bigint", "embedding": "array<float>"},
    "profile_lines": {"line_id": "bigint", "line_text": "string"},
    "saved_weights": {
        "layer": "bigint",
        "weight": "array<array<double>>",
        "bias": "array<double>",
    },
}

# The seven source tables, and the columns of each that the feature build needs.
SOURCE_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "accounts": (
        "account_id",
        "verified",
        "parent_id",
        "is_premium",
        "subscription_status",
        "company_size",
    ),
    "wallets": ("account_id", "wallet_amount", "is_unlimited"),
    "subscriptions": ("account_id", "subscription_amount", "currency"),
    "logins": ("account_id", "last_login"),
    "invitations": ("account_id", "interview_mode", "interview_status"),
    "kits": ("account_id",),
    "job_postings": ("account_id",),
}
# Source tables with a foreign key to accounts.
ACCOUNT_CHILD_TABLES = tuple(name for name in SOURCE_COLUMNS if name != "accounts")


def row_id_column(table: str) -> str:
    """Return the name of a table's row ID column."""
    return next(iter(TABLES[table]))


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())

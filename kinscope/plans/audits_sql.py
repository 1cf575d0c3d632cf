"""The audits in DuckDB SQL."""

from kinscope.plans.families_sql import VERIFIED_ACTIVITY
from kinscope.plans.features_sql import (
    AS_OF,
    LOGIN_TIME,
    SIZE_BANDS,
    for_each_column,
    number,
)

ACCOUNT_CHILD_TABLES = "wallets, subscriptions, logins, invitations, kits, job_postings"
IN_KNOWN_ACCOUNTS = "IN (SELECT account_id FROM accounts)"

VALIDATION_RULES = {
    **{
        f"{table}.account_id": f"account_id {IN_KNOWN_ACCOUNTS}"
        for table in ACCOUNT_CHILD_TABLES.split(", ")
    },
    "accounts.parent_id": f"parent_id = 0 OR parent_id {IN_KNOWN_ACCOUNTS}",
    "accounts.verified": "verified IN ('0', '1')",
    "accounts.is_premium": f"{number('is_premium')} IS NOT NULL",
    "accounts.subscription_status": f"{number('subscription_status')} IS NOT NULL",
    "accounts.company_size": f"company_size IN {SIZE_BANDS}",
    "wallets.wallet_amount": f"{number('wallet_amount')} >= 0",
    "wallets.is_unlimited": f"{number('is_unlimited')} IS NOT NULL",
    "subscriptions.subscription_amount": f"{number('subscription_amount')} >= 0",
    "logins.last_login": f"{LOGIN_TIME} <= {AS_OF}",
    "invitations.interview_mode": "regexp_full_match(interview_mode, '[0-9]')",
    "invitations.interview_status": "regexp_full_match(interview_status, '[0-9]')",
}

SOURCE_VALIDATION = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER (cell IS NULL) AS null_count, count(*) FILTER (cell = '') AS empty_count,
           count(*) FILTER (cell <> '' AND passes IS NOT TRUE) AS invalid_count
    FROM (SELECT {column}::VARCHAR AS cell, {rule} AS passes FROM {column.split(".")[0]})"""
    for column, rule in VALIDATION_RULES.items()
)

CHILD_TABLE_ROWS = for_each_column(
    ACCOUNT_CHILD_TABLES, "SELECT '@' AS source_table, account_id FROM @", " UNION ALL "
)

UNATTRIBUTED_ACTIVITY = f"""
SELECT source_table,
       CASE WHEN owned.account_id IS NULL THEN 'no_id'
            WHEN holder.account_id IS NULL THEN 'unknown'
            WHEN holder.verified IS DISTINCT FROM '1' THEN 'unverified'
            WHEN holder.parent_id = 0 THEN 'root'
            WHEN above.verified = '1' AND above.parent_id = 0 THEN 'child'
            ELSE 'detached' END AS fate,
       count(*) AS row_count, count(DISTINCT owned.account_id) AS account_count
FROM ({CHILD_TABLE_ROWS}) owned
LEFT JOIN accounts holder ON holder.account_id = owned.account_id
LEFT JOIN accounts above ON above.account_id = holder.parent_id
GROUP BY 1, 2"""

WALLET_FANOUT_AUDIT = f"""
WITH counted AS (
    SELECT *,
           greatest((SELECT count(*) FROM wallets WHERE account_id = own.account_id), 1) AS copies
    FROM ({VERIFIED_ACTIVITY}) own)
SELECT root.account_id, root.copies AS feature_rows, count(child.account_id) AS inflated_children,
       coalesce(sum((child.copies - 1) * (child.invites_count + child.interview_done)), 0)::BIGINT
           AS excess_invitations,
       coalesce(sum((child.copies - 1) * child.pre_recorded_kit_counts), 0)::BIGINT AS excess_kits,
       coalesce(sum((child.copies - 1) * child.jobs_posted), 0)::BIGINT AS excess_jobs
FROM counted root LEFT JOIN counted child ON child.parent_id = root.account_id AND child.copies > 1
WHERE root.parent_id = 0 GROUP BY 1, 2 HAVING feature_rows > 1 OR inflated_children > 0"""

ALL_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
NORM = "sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)))"

SAVED_ARTIFACT_AUDIT = f"""
SELECT account_id, coalesce(profiles, 0) AS profile_rows,
       CASE WHEN profiles IS NULL THEN 'no_profile' WHEN embedding IS NULL THEN 'no_embedding'
            WHEN len(embedding) <> 32 THEN 'wrong_width' WHEN NOT {ALL_FINITE} THEN 'not_finite'
            WHEN {NORM} = 0 THEN 'zero' WHEN abs({NORM} - 1) > 0.001 THEN 'not_unit'
            ELSE 'ok' END AS status
FROM (SELECT account_id, count(*) AS profiles FROM saved_profiles GROUP BY 1)
FULL JOIN saved_embeddings USING (account_id)"""

TIMESTAMPED_ROWS = for_each_column(
    "subscriptions, invitations, kits, job_postings",
    "SELECT unnest(['@', 'any']) AS source_table, account_id, created_at FROM @",
    " UNION ALL ",
)

# The exact numbers, of which the job gives estimates.
ACTIVE_ACCOUNTS = f"""
SELECT date_trunc('month', created_at)::DATE AS month, source_table, count(*) AS row_count,
       count(DISTINCT account_id) AS active_accounts
FROM ({TIMESTAMPED_ROWS}) WHERE account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""

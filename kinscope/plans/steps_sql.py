"""Individual pipeline transformations in DuckDB SQL."""

from kinscope.plans.embeddings_sql import WELL_FORMED_EMBEDDINGS
from kinscope.plans.families_sql import VERIFIED_ACTIVITY
from kinscope.plans.features_sql import (
    ACTIVITY_COUNTS,
    AS_OF,
    CLEAN_ACCOUNTS,
    INVITATION_MEASURES,
    INVITATION_SUMMARY,
    KIT_AND_JOB_COUNTS,
    LOGIN_TIME,
    PAYMENT,
    recency_bucket_sql,
    days_between,
    for_each_column,
    flag_sql,
    number,
    round_to_tenths_sql,
)
from kinscope.plans.ingest_sql import FEATURE_FILE_LOAD
from kinscope.plans.lookalikes_sql import EXAMPLE_QUERY, unit_vectors_sql, neighbors_sql
from kinscope.plans.model_sql import MODEL_INPUTS, forward_pass_sql
from kinscope.plans.profiles_sql import (
    COUNT_COLUMNS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    SAVED_PROFILE_CTES,
    SIZE_CODE,
    explode_vector_sql,
)

BLANK_TO_NULL_COLUMNS = for_each_column(
    "verified, is_premium, subscription_status, company_size", "nullif(@, '') AS @"
)
ACCOUNTS = """
SELECT account_id, verified, parent_id, is_premium, subscription_status, company_size
FROM accounts"""
INVITATIONS = "SELECT invitation_id, account_id, interview_mode, interview_status FROM invitations"
ZERO_FILLED = for_each_column(ACTIVITY_COUNTS, "coalesce(@, 0) AS @")

PARENT_LINKS = "SELECT account_id AS child_id, parent_id FROM accounts"
VERIFIED_ACCOUNTS = f"{ACCOUNTS} WHERE verified = '1'"
RECORDED_OR_LIVE = f"{INVITATIONS} WHERE interview_mode IN ('1', '2')"
DONE_INVITATIONS = f"{INVITATIONS} WHERE interview_status IS DISTINCT FROM '0'"
NON_ROOTS = f"{ACCOUNTS} WHERE parent_id IS DISTINCT FROM 0"
EXAMPLE_ACCOUNT_PROFILES = "SELECT * FROM saved_profiles WHERE account_id = 9579"
BLANKS_AS_NULLS = f"SELECT * REPLACE ({BLANK_TO_NULL_COLUMNS}) FROM ({ACCOUNTS})"

BALANCES = f"SELECT wallet_id, wallet_amount, {number('wallet_amount')} AS balance FROM wallets"
CLAMPED_BALANCES = f"SELECT *, if(balance > 0, balance, 0) AS clamped FROM ({BALANCES})"
ROUNDED_BALANCES = (
    f"SELECT *, {round_to_tenths_sql('balance')} AS rounded FROM ({BALANCES})"
)
PREMIUM_FLAGS = f"SELECT account_id, is_premium, {flag_sql(number('is_premium'))} AS flag FROM accounts"
RECODED_STATUSES = f"""
SELECT account_id, subscription_status, if(code = 2, 0, code) AS status
FROM (SELECT *, {number("subscription_status")} AS code FROM accounts)"""
CONVERTED_PAYMENTS = f"""
SELECT payment_id, account_id, subscription_amount, currency, {PAYMENT} AS base_amount
FROM subscriptions"""

LOGIN_TIMES = (
    f"SELECT login_id, account_id, last_login, {LOGIN_TIME} AS login_time FROM logins"
)
LOGIN_AGES = f"SELECT login_id, account_id, {days_between(LOGIN_TIME, AS_OF)} AS days FROM logins"
LOGIN_BUCKETS = f"SELECT *, {recency_bucket_sql('days')} AS bucket FROM ({LOGIN_AGES})"
MIN_LOGIN_AGES = f"""
SELECT account_id, min(days) AS days FROM ({LOGIN_AGES}) WHERE account_id IS NOT NULL GROUP BY 1"""

WALLET_COUNTS = """
SELECT account_id, count(*) AS wallet_rows FROM wallets WHERE account_id IS NOT NULL GROUP BY 1"""
CURRENCY_TOTALS = f"""
SELECT currency, round(sum(base_amount), 1) AS base_total, count(*) AS payments
FROM ({CONVERTED_PAYMENTS}) WHERE currency IS NOT NULL GROUP BY 1"""
STATUS_COUNTS = f"""
SELECT interview_status, {INVITATION_MEASURES}
FROM invitations WHERE interview_status IS NOT NULL GROUP BY 1"""
PARENT_FREQUENCIES = f"""
SELECT parent_id, count(*) AS frequency
FROM ({VERIFIED_ACCOUNTS}) WHERE parent_id IS NOT NULL GROUP BY 1"""
COMPANY_SIZE_MODE = f"""
SELECT company_size FROM ({VERIFIED_ACCOUNTS}) WHERE company_size <> ''
GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"""

CHILD_COUNTS = f"SELECT account_id, parent_id, sub_user FROM ({CLEAN_ACCOUNTS})"
FILLED_ACTIVITY = (
    f"SELECT account_id, parent_id, {ZERO_FILLED} FROM ({VERIFIED_ACTIVITY})"
)
CHILD_ACTIVITY = f"""
SELECT parent_id AS account_id, {for_each_column(ACTIVITY_COUNTS, "sum(@)::BIGINT AS @")}
FROM ({FILLED_ACTIVITY}) WHERE parent_id <> 0 GROUP BY parent_id"""
LEFT_JOINED_ACTIVITY = f"""
SELECT account_id, {ZERO_FILLED}
FROM ({INVITATION_SUMMARY}) LEFT JOIN ({KIT_AND_JOB_COUNTS}) USING (account_id)
WHERE recorded_interview_count > 0"""

FILLED_CATEGORIES = f"{SAVED_PROFILE_CTES} SELECT profile_id, company_size, since_last_login FROM filled"
FILLED_NUMBERS = (
    f"{SAVED_PROFILE_CTES} SELECT profile_id, {NUMERIC_COLUMNS} FROM filled"
)
SCALED_COUNTS = f"{SAVED_PROFILE_CTES} SELECT profile_id, {COUNT_COLUMNS} FROM encoded"
SCALED_MONEY = f"{SAVED_PROFILE_CTES} SELECT profile_id, {MONEY_COLUMNS} FROM encoded"
SIZE_CODES = f"SELECT account_id, company_size, {SIZE_CODE} AS size_code FROM accounts"
INCOMING_RECENCY_ONE_HOT = f"""{SAVED_PROFILE_CTES}
SELECT line_id, since_last_login,
       list_transform(categories, lambda b: if(b = since_last_login, 1, 0)) AS recency_slots
FROM ({FEATURE_FILE_LOAD}), moments"""

PROFILE_LATENT_VECTORS = f"""
SELECT profile_id, {explode_vector_sql("vector")} FROM ({forward_pass_sql(MODEL_INPUTS, "profile_id", 3)})"""
COSINES = f"""
WITH pool AS MATERIALIZED ({unit_vectors_sql(WELL_FORMED_EMBEDDINGS)})
SELECT pool.account_id, list_dot_product(pool.embedding, asked.embedding) AS cosine
FROM pool, ({EXAMPLE_QUERY}) asked"""
BEST_MATCHES = f"SELECT * EXCLUDE (query_id) FROM ({neighbors_sql(WELL_FORMED_EMBEDDINGS, EXAMPLE_QUERY)})"

"""DuckDB SQL implementations of the feature table and its per-account aggregates."""

AS_OF = "TIMESTAMP '2024-06-10 11:24:30'"
INVITATION_COUNTS = (
    "recorded_interview_count, live_interview_count, invites_count, interview_done"
)
ACTIVITY_COUNTS = f"{INVITATION_COUNTS}, pre_recorded_kit_counts, jobs_posted"
SIZE_BANDS = "['1-25', '26-100', '101-500', '500-1000', 'More than 1000']"


def for_each_column(columns: str, template: str, separator: str = ", ") -> str:
    """Substitute each comma-separated column name for `@` in the template and join the results."""
    return separator.join(
        template.replace("@", name.strip()) for name in columns.split(",")
    )


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(trim({expr}) AS DOUBLE)) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"""


def flag_sql(expr: str) -> str:
    """Build an expression that truncates a number to a 32-bit integer, or 0 on null or overflow."""
    return f"coalesce(TRY_CAST(trunc({expr}) AS INTEGER), 0)"


def round_to_tenths_sql(expr: str) -> str:
    """Build an expression that rounds to one decimal place using half-even rounding."""
    return f"(round_even(({expr}) * 10, 0) / 10 + 0)"


def days_between(start: str, end: str) -> str:
    """Build an expression for the days between two timestamps, rounded down."""
    return f"floor((epoch({end}) - epoch({start})) / 86400)::BIGINT"


def recency_bucket_sql(days: str) -> str:
    """Build an expression that maps a day count to its recency bucket."""
    return f"""CASE WHEN {days} < 0 THEN NULL WHEN {days} < 30 THEN 0 WHEN {days} < 90 THEN 1
        WHEN {days} < 180 THEN 2 WHEN {days} < 365 THEN 3 WHEN {days} >= 365 THEN 4 END"""


LOGIN_TIME = r"""CASE WHEN regexp_full_match(last_login, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND last_login >= '0001' THEN try_strptime(last_login, '%Y-%m-%d %H:%M:%S') END"""
BALANCE = f"coalesce({number('wallet_amount')}, 0)"
PAYMENT = round_to_tenths_sql(
    f"greatest({number('subscription_amount')}, 0) / if(currency = 0, 1, 85)"
)

CLEAN_ACCOUNTS = f"""
WITH kept AS (FROM accounts WHERE verified = '1')
SELECT account_id, parent_id, {flag_sql(number("is_premium"))} AS is_premium,
       {flag_sql(f"nullif({number('subscription_status')}, 2)")} AS subscription_status,
       coalesce(nullif(company_size, ''),
                (SELECT company_size FROM kept WHERE company_size <> ''
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS company_size,
       (SELECT count(*) FROM kept child WHERE child.parent_id = kept.account_id) AS sub_user
FROM kept"""

CLEAN_WALLETS = f"""
SELECT wallet_id, account_id, greatest({BALANCE}, 0) AS wallet_amount,
       {flag_sql(number("is_unlimited"))} AS is_unlimited
FROM wallets"""

SUBSCRIPTION_SUMMARY = f"""
SELECT account_id, round(sum({PAYMENT}), 1) AS subscription_sum, count(*) AS subscription_count
FROM subscriptions WHERE account_id IS NOT NULL GROUP BY 1"""

LOGIN_RECENCY = f"""
SELECT *, {recency_bucket_sql("days_since_login")} AS since_last_login
FROM (SELECT account_id, min({days_between(LOGIN_TIME, AS_OF)}) AS days_since_login
      FROM logins WHERE account_id IS NOT NULL GROUP BY 1)"""

INVITATION_MEASURES = """
    count(*) FILTER (interview_mode = '1') AS recorded_interview_count,
    count(*) FILTER (interview_mode = '2') AS live_interview_count,
    count(*) FILTER (interview_status = '0') AS invites_count,
    count(*) FILTER (interview_status IS DISTINCT FROM '0') AS interview_done"""

INVITATION_SUMMARY = f"""
SELECT account_id, {INVITATION_MEASURES} FROM invitations WHERE account_id IS NOT NULL GROUP BY 1"""

KIT_COUNTS = """
SELECT account_id, count(*) AS pre_recorded_kit_counts
FROM kits WHERE account_id IS NOT NULL GROUP BY 1"""

JOB_COUNTS = """
SELECT account_id, count(*) AS jobs_posted
FROM job_postings WHERE account_id IS NOT NULL GROUP BY 1"""

KIT_AND_JOB_COUNTS = f"""
SELECT account_id, {for_each_column("pre_recorded_kit_counts, jobs_posted", "coalesce(@, 0) AS @")}
FROM ({KIT_COUNTS}) FULL JOIN ({JOB_COUNTS}) USING (account_id)"""


def merge_accounts_sql(wallets_sql: str, invitations_sql: str) -> str:
    """Build a query for each verified account's metrics, given cleaned wallets and invitation counts."""
    return f"""
    SELECT * EXCLUDE (wallet_id, days_since_login) FROM ({CLEAN_ACCOUNTS})
    LEFT JOIN ({wallets_sql}) USING (account_id)
    LEFT JOIN ({SUBSCRIPTION_SUMMARY}) USING (account_id)
    LEFT JOIN ({invitations_sql}) USING (account_id)
    LEFT JOIN ({KIT_COUNTS}) USING (account_id)
    LEFT JOIN ({JOB_COUNTS}) USING (account_id)
    LEFT JOIN ({LOGIN_RECENCY}) USING (account_id)"""


def rollup_sql(metrics_sql: str, recency_expr: str = "own.since_last_login") -> str:
    """Build the feature table query by rolling per-account metrics up to root accounts."""
    return f"""
    WITH figures AS ({metrics_sql}),
    below AS (SELECT parent_id, {for_each_column(ACTIVITY_COUNTS, "sum(@)::BIGINT AS @")},
                     min(since_last_login) AS since_last_login FROM figures GROUP BY 1)
    SELECT account_id, is_premium, subscription_status, company_size, sub_user,
           {round_to_tenths_sql("coalesce(wallet_amount, 0)")} AS wallet_amount,
           coalesce(is_unlimited, 0) AS is_unlimited,
           {round_to_tenths_sql("coalesce(subscription_sum, 0)")} AS subscription_sum,
           coalesce(subscription_count, 0) AS subscription_count,
           {for_each_column(ACTIVITY_COUNTS, "coalesce(own.@, 0) + coalesce(below.@, 0) AS @")},
           coalesce({recency_expr}, 4) AS since_last_login
    FROM figures own LEFT JOIN below ON below.parent_id = own.account_id WHERE own.parent_id = 0"""


MERGED_ACCOUNTS = merge_accounts_sql(CLEAN_WALLETS, INVITATION_SUMMARY)
ACCOUNT_FEATURES = rollup_sql(MERGED_ACCOUNTS)
ROLLUP_ACCOUNTS = rollup_sql(
    MERGED_ACCOUNTS, "least(own.since_last_login, below.since_last_login)"
)
ACCOUNT_FEATURES_VARIANT = rollup_sql(
    merge_accounts_sql(
        f"""SELECT wallet_id, account_id, {BALANCE} AS wallet_amount,
                   {flag_sql(number("is_unlimited"))} AS is_unlimited FROM wallets""",
        f"{INVITATION_SUMMARY} HAVING recorded_interview_count > 0",
    )
)

IS_TOP_BALANCE_WALLET = "row_number() OVER (PARTITION BY account_id ORDER BY wallet_amount DESC, is_unlimited DESC) = 1"
BEFORE_CUTOFF = for_each_column(
    "accounts, subscriptions, invitations, kits, job_postings",
    "@ AS (FROM @ WHERE created_at IS NULL OR created_at < TIMESTAMP '2024-05-01')",
)

ACCOUNT_FEATURES_REFRESH = f"""
WITH stored AS (WITH {BEFORE_CUTOFF} FROM ({ACCOUNT_FEATURES}) QUALIFY {IS_TOP_BALANCE_WALLET}),
fresh AS (FROM ({ACCOUNT_FEATURES}) QUALIFY {IS_TOP_BALANCE_WALLET})
SELECT *, CASE WHEN account_id NOT IN (SELECT account_id FROM stored) THEN 'inserted'
               WHEN account_id IN (SELECT account_id FROM (FROM fresh EXCEPT FROM stored))
               THEN 'updated' ELSE 'unchanged' END AS change
FROM fresh"""

LOGIN_RECENCY_BACKFILL = f"""
WITH times AS (SELECT account_id, {LOGIN_TIME} AS login_time FROM logins),
ages AS (
    SELECT midnight::DATE AS as_of, accounts.account_id,
           min({days_between("login_time", "midnight")}) AS days_since_login
    FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)
         AS months(midnight)
    JOIN accounts ON verified = '1' AND parent_id = 0
    LEFT JOIN times ON times.account_id = accounts.account_id AND login_time <= midnight
    GROUP BY ALL)
SELECT *, coalesce({recency_bucket_sql("days_since_login")}, 4) AS since_last_login FROM ages"""

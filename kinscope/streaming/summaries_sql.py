"""DuckDB reference queries for the summary streams' results after all input is processed."""

from kinscope.plans.families_sql import ROLLUP_ACTIVITY
from kinscope.plans.features_sql import (
    ACTIVITY_COUNTS,
    AS_OF,
    INVITATION_MEASURES,
    LOGIN_TIME,
    recency_bucket_sql,
    days_between,
)

LATEST_LOGINS = f"""
SELECT *, coalesce({recency_bucket_sql(days_between("latest_login", AS_OF))}, 4) AS since_last_login
FROM (SELECT account_id, max({LOGIN_TIME}) AS latest_login
      FROM logins WHERE account_id IS NOT NULL GROUP BY 1)"""

MONTHLY_INVITATIONS = f"""
SELECT account_id, date_trunc('month', created_at)::DATE AS month, {INVITATION_MEASURES}
FROM (SELECT DISTINCT * FROM invitations)
WHERE account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""

ACTIVE_ROOTS = f"""
SELECT account_id, {ACTIVITY_COUNTS} FROM ({ROLLUP_ACTIVITY})
WHERE greatest({ACTIVITY_COUNTS}) > 0"""

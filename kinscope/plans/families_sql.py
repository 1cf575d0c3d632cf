"""DuckDB SQL implementations of the account hierarchy jobs."""

from kinscope.plans.features_sql import (
    ACTIVITY_COUNTS,
    INVITATION_SUMMARY,
    JOB_COUNTS,
    KIT_COUNTS,
    LOGIN_RECENCY,
    for_each_column,
)

VERIFIED_ACTIVITY = f"""
SELECT account_id, parent_id, {ACTIVITY_COUNTS} FROM accounts
LEFT JOIN ({INVITATION_SUMMARY}) USING (account_id)
LEFT JOIN ({KIT_COUNTS}) USING (account_id)
LEFT JOIN ({JOB_COUNTS}) USING (account_id)
WHERE verified = '1'"""

HIERARCHY_TOTALS = for_each_column(
    ACTIVITY_COUNTS, "coalesce(sum(member.@), 0)::BIGINT AS @"
)

ROLLUP_ACTIVITY = f"""
WITH activity AS ({VERIFIED_ACTIVITY})
SELECT root.account_id, count(*) - 1 AS sub_user, {HIERARCHY_TOTALS}
FROM activity root JOIN activity member ON root.account_id IN (member.account_id, member.parent_id)
WHERE root.parent_id = 0 GROUP BY 1"""

ROLLUP_ACTIVITY_DEEP = f"""
WITH RECURSIVE tree AS (
    SELECT account_id AS root_id, account_id, 0 AS depth
    FROM accounts WHERE verified = '1' AND parent_id = 0
    UNION ALL
    SELECT root_id, child.account_id, depth + 1
    FROM tree JOIN accounts child ON child.parent_id = tree.account_id AND verified = '1')
SELECT root_id AS account_id, count(*) AS family_size, max(depth) AS max_depth, {HIERARCHY_TOTALS}
FROM tree JOIN ({VERIFIED_ACTIVITY}) member USING (account_id) GROUP BY root_id"""

ACCOUNT_ROOTS = """
WITH RECURSIVE tree AS (
    SELECT account_id,
           CASE WHEN parent_id = 0 THEN 'rooted' WHEN parent_id IS NULL THEN 'null_parent'
                ELSE 'missing_parent' END AS outcome,
           if(parent_id = 0, account_id, NULL) AS root_id, if(parent_id = 0, 0, NULL) AS depth
    FROM accounts WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT child.account_id, outcome, root_id, depth + 1
    FROM tree JOIN accounts child ON child.parent_id = tree.account_id)
SELECT account_id, coalesce(outcome, 'cycle') AS outcome, root_id, depth
FROM accounts LEFT JOIN tree USING (account_id)"""

ACCOUNT_RECENCY_BUCKETS = f"""
SELECT account_id, parent_id, since_last_login AS own_bucket
FROM accounts LEFT JOIN ({LOGIN_RECENCY}) USING (account_id) WHERE verified = '1'"""

SIBLING_LOGIN_RECENCY = f"""
SELECT *, CASE WHEN parent_id = 0 THEN own_bucket
               WHEN parent_id <> 0 THEN min(own_bucket) OVER (PARTITION BY parent_id)
          END AS since_last_login
FROM ({ACCOUNT_RECENCY_BUCKETS})"""

FAMILY_LOGIN_RECENCY = f"""
WITH buckets AS (SELECT *, coalesce(own_bucket, 4) AS bucket FROM ({ACCOUNT_RECENCY_BUCKETS}))
SELECT root.account_id, root.bucket AS own_bucket,
       least(root.bucket, min(child.bucket)) AS family_bucket,
       count(*) FILTER (child.bucket < root.bucket) AS fresher_children
FROM buckets root LEFT JOIN buckets child ON child.parent_id = root.account_id
WHERE root.parent_id = 0 GROUP BY 1, 2"""

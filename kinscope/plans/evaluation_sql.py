"""DuckDB SQL implementations of the look-alike evaluation jobs."""

from kinscope.plans.embeddings_sql import STORED_EMBEDDINGS, WELL_FORMED_EMBEDDINGS
from kinscope.plans.features_sql import for_each_column
from kinscope.plans.lookalikes_sql import (
    LOOKALIKES_ALL_ACCOUNTS,
    EMBEDDINGS_WITH_PROFILES,
    unit_vectors_sql,
    neighbors_sql,
)

CATEGORICAL_COLUMNS = (
    "is_premium, is_unlimited, subscription_status, company_size, since_last_login"
)
COLUMN_AGREEMENT = """
SELECT '@' AS column_name, count(q.@ = c.@) AS pair_count,
       count(*) FILTER (q.@ = c.@) AS agreeing_pairs,
       agreeing_pairs / nullif(pair_count, 0) AS agreement,
       (SELECT sum(part * part)
        FROM (SELECT count(*) / sum(count(*)) OVER () AS part
              FROM traits WHERE traits.@ IS NOT NULL GROUP BY traits.@)) AS chance
FROM ranked JOIN traits q ON q.account_id = query_id
JOIN traits c ON c.account_id = ranked.account_id"""

LOOKALIKE_AGREEMENT = f"""
WITH ranked AS ({LOOKALIKES_ALL_ACCOUNTS}), traits AS ({unit_vectors_sql(EMBEDDINGS_WITH_PROFILES)})
{for_each_column(CATEGORICAL_COLUMNS, COLUMN_AGREEMENT, " UNION ALL ")}"""

GRAPH = f"""
ranked AS MATERIALIZED ({LOOKALIKES_ALL_ACCOUNTS}),
nodes AS (SELECT account_id AS node FROM ({unit_vectors_sql(WELL_FORMED_EMBEDDINGS)})),
links AS MATERIALIZED (SELECT query_id, account_id FROM ranked
                       INTERSECT SELECT account_id, query_id FROM ranked)"""

LOOKALIKE_EXPOSURE = f"""
WITH {GRAPH}
SELECT node AS account_id,
       (SELECT count(*) FROM ranked WHERE ranked.account_id = node) AS times_listed,
       (SELECT count(*) FROM ranked WHERE ranked.account_id = node AND rank = 1) AS times_first,
       (SELECT count(*) FROM links WHERE query_id = node)::INT AS mutual_count
FROM nodes"""

# Seed label propagation only from accounts whose ID is smaller than all their neighbors' IDs.
LOOKALIKE_GROUPS = f"""
WITH RECURSIVE {GRAPH},
reached AS (
    SELECT node, node AS origin FROM nodes
    WHERE node NOT IN (SELECT query_id FROM links WHERE account_id < query_id)
    UNION
    SELECT account_id, origin FROM reached JOIN links ON query_id = node AND account_id > origin)
SELECT node AS account_id, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY node"""

LOOKALIKE_OVERLAP = f"""
WITH saved AS ({unit_vectors_sql(WELL_FORMED_EMBEDDINGS)}), modelled AS ({unit_vectors_sql(STORED_EMBEDDINGS)}),
old_pool AS (SELECT account_id, embedding FROM saved SEMI JOIN modelled USING (account_id)),
new_pool AS (SELECT account_id, embedding FROM modelled SEMI JOIN saved USING (account_id)),
earlier AS MATERIALIZED ({neighbors_sql("FROM old_pool")}),
later AS MATERIALIZED ({neighbors_sql("FROM new_pool")}),
shared AS (SELECT query_id, earlier.rank = 1 AND later.rank = 1 AS leads
           FROM earlier JOIN later USING (query_id, account_id))
SELECT account_id, count(leads)::INT AS shared_count, coalesce(bool_or(leads), false) AS same_first
FROM saved JOIN modelled USING (account_id) LEFT JOIN shared ON query_id = account_id GROUP BY 1"""

"""DuckDB SQL implementations of the look-alike explanation jobs."""

from kinscope.plans.features_sql import for_each_column
from kinscope.plans.ingest_sql import DEDUPLICATED_PROFILES
from kinscope.plans.lookalikes_sql import (
    EMBEDDINGS_WITH_PROFILES,
    REQUESTED_QUERIES,
    unit_vectors_sql,
    neighbors_sql,
)
from kinscope.plans.profiles_sql import (
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PROFILES,
    preprocessing_ctes,
)

LOOKALIKE_REASONS = f"""
WITH inputs AS MATERIALIZED (
    {preprocessing_ctes(PROFILES, DEDUPLICATED_PROFILES)}
    SELECT account_id, unnest([{for_each_column(NUMERIC_COLUMNS, "struct_pack(name := '@', slots := [@])")},
        struct_pack(name := 'company_size', slots := [size_code::DOUBLE]),
        struct_pack(name := 'since_last_login', slots := recency_slots::DOUBLE[])]) AS feature
    FROM encoded),
gaps AS (
    SELECT pairs.*, a.feature.name AS name,
           round(list_distance(a.feature.slots, b.feature.slots), 9) AS gap,
           min(gap) OVER pair AS least_gap, max(gap) OVER pair AS most_gap
    FROM ({neighbors_sql(EMBEDDINGS_WITH_PROFILES, REQUESTED_QUERIES)}) pairs
    JOIN inputs a ON a.account_id = query_id
    JOIN inputs b ON b.account_id = pairs.account_id AND a.feature.name = b.feature.name
    WINDOW pair AS (PARTITION BY query_id, rank))
SELECT query_id, rank, account_id, similarity_score,
       list(name ORDER BY name) FILTER (gap = least_gap) AS least_different, least_gap,
       coalesce(list(name ORDER BY name) FILTER (gap = most_gap AND gap > 0), []) AS most_different,
       most_gap
FROM gaps GROUP BY ALL"""

_NAMED_VALUE = (
    "struct_pack(column_name := '@', value := if(isfinite(@::DOUBLE), @::DOUBLE, NULL))"
)
PEER_BENCHMARK = f"""
WITH measured AS MATERIALIZED (
    SELECT account_id,
           unnest([{for_each_column(f"{MEASURE_COLUMNS}, recorded_interview_count", _NAMED_VALUE)}],
                  recursive := true)
    FROM ({unit_vectors_sql(EMBEDDINGS_WITH_PROFILES)})),
peers AS (
    SELECT query_id AS account_id, column_name, count(value) AS found, median(value) AS peer_median
    FROM ({neighbors_sql(EMBEDDINGS_WITH_PROFILES)}) JOIN measured USING (account_id) GROUP BY query_id, column_name)
SELECT account_id, column_name, value AS own_value, coalesce(found, 0)::INT AS peer_count,
       peer_median, round(peer_median - value, 4) AS shortfall
FROM measured LEFT JOIN peers USING (account_id, column_name)"""

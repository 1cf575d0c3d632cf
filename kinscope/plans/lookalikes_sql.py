"""Brute-force DuckDB SQL implementations of the exact nearest neighbor searches."""

from kinscope.plans.embeddings_sql import (
    INCOMING_EMBEDDINGS,
    STORED_EMBEDDINGS,
    WELL_FORMED_EMBEDDINGS,
    embed_sql,
    l2_normalize_sql,
)
from kinscope.plans.features_sql import SIZE_BANDS
from kinscope.plans.ingest_sql import FEATURE_FILE_LOAD, DEDUPLICATED_PROFILES

REQUESTED_QUERIES = (
    "FROM pool WHERE account_id IN (SELECT account_id FROM lookalike_requests)"
)
EXAMPLE_QUERY = "FROM pool WHERE account_id = 9579"


def unit_vectors_sql(source_sql: str) -> str:
    """Build a query that L2-normalizes embeddings and drops zero vectors."""
    return f"FROM ({l2_normalize_sql(source_sql, floor=0)}) WHERE norm > 0"


def neighbors_sql(
    candidates_sql: str,
    queries_sql: str = "FROM pool",
    keep: str = "rank <= 5",
    pair: str = "true",
    key: str = "",
) -> str:
    """Build a query that ranks the other candidates by cosine similarity to each query account.

    `pair` is a join condition on query `q` and candidate `c`; `keep` filters the ranked rows.
    """
    return f"""
    WITH pool AS MATERIALIZED ({unit_vectors_sql(candidates_sql)})
    SELECT {key and f"{key},"} query_id,
           row_number() OVER (PARTITION BY {key or "query_id"}
                              ORDER BY round(cosine, 9) DESC, account_id)::INT AS rank,
           account_id, round(cosine, 4) + 0 AS similarity_score
    FROM (SELECT {key and f"q.{key},"} q.account_id AS query_id, c.account_id,
                 list_dot_product(q.embedding, c.embedding) AS cosine
          FROM ({queries_sql}) q JOIN pool c ON q.account_id <> c.account_id AND {pair})
    QUALIFY {keep}"""


def join_profiles_sql(ranked_sql: str) -> str:
    """Build a query that adds each neighbor's first profile before the score column."""
    return f"""
    SELECT query_id, rank, profile.*, similarity_score
    FROM ({ranked_sql}) JOIN ({DEDUPLICATED_PROFILES}) profile USING (account_id)"""


EMBEDDINGS_WITH_PROFILES = (
    f"FROM ({WELL_FORMED_EMBEDDINGS}) JOIN ({DEDUPLICATED_PROFILES}) USING (account_id)"
)

LOOKALIKES_ALL_ACCOUNTS = neighbors_sql(WELL_FORMED_EMBEDDINGS)
RECOMMEND_BATCH = join_profiles_sql(
    neighbors_sql(EMBEDDINGS_WITH_PROFILES, REQUESTED_QUERIES)
)
RECOMMEND_ACCOUNT = f"SELECT * EXCLUDE (query_id) FROM ({join_profiles_sql(neighbors_sql(EMBEDDINGS_WITH_PROFILES, EXAMPLE_QUERY))})"

SIMILARITY_RANKING = f"""
SELECT account_id, rank::BIGINT AS rank, similarity_score
FROM ({neighbors_sql(WELL_FORMED_EMBEDDINGS, EXAMPLE_QUERY, keep="true")})"""

LOOKALIKES_NEW_PROFILES = neighbors_sql(
    STORED_EMBEDDINGS,
    unit_vectors_sql(embed_sql(FEATURE_FILE_LOAD, "line_id, account_id")),
    key="line_id",
)

EMBEDDINGS_WITH_SIZE_BAND = (
    f"{EMBEDDINGS_WITH_PROFILES} WHERE company_size IN {SIZE_BANDS}"
)
LOOKALIKES_SAME_SIZE = f"""
SELECT ranked.*, company_size
FROM ({neighbors_sql(EMBEDDINGS_WITH_SIZE_BAND, pair="q.company_size = c.company_size")}) ranked
JOIN ({DEDUPLICATED_PROFILES}) USING (account_id)"""

PREMIUM_AUDIENCE = f"""
SELECT * EXCLUDE (rank)
FROM ({neighbors_sql(EMBEDDINGS_WITH_PROFILES, keep="rank = 1", pair="q.is_premium = 0 AND c.is_premium = 1")})"""

LOOKALIKE_LISTS_REFRESH = f"""
WITH stored AS MATERIALIZED ({STORED_EMBEDDINGS}),
delivered AS MATERIALIZED (SELECT account_id, embedding FROM ({INCOMING_EMBEDDINGS})),
merged AS (FROM stored ANTI JOIN delivered USING (account_id) UNION ALL FROM delivered),
earlier AS MATERIALIZED ({neighbors_sql("FROM stored")}),
later AS MATERIALIZED ({neighbors_sql("FROM merged")})
SELECT *, NOT EXISTS (FROM earlier WHERE earlier.query_id = later.query_id
                                     AND earlier.account_id = later.account_id) AS is_new
FROM later"""

LISTS_AFTER_PURGE = f"""
WITH earlier AS MATERIALIZED ({LOOKALIKES_ALL_ACCOUNTS}), later AS MATERIALIZED ({neighbors_sql(EMBEDDINGS_WITH_PROFILES)})
SELECT later.*, earlier.rank AS previous_rank
FROM later LEFT JOIN earlier USING (query_id, account_id)"""

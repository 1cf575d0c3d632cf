"""DuckDB SQL implementations of the embedding jobs."""

from kinscope.plans.audits_sql import ALL_FINITE, NORM
from kinscope.plans.ingest_sql import DEDUPLICATED_PROFILES, LATEST_LINES
from kinscope.plans.model_sql import ALL_BUCKETS, forward_pass_sql
from kinscope.plans.profiles_sql import PROFILES, preprocessing_ctes, explode_vector_sql


def l2_normalize_sql(source_sql: str, floor: float = 1e-12) -> str:
    """Build a query that L2-normalizes `embedding` and adds its original `norm`."""
    return f"""
    SELECT * REPLACE (list_transform(embedding, lambda x: x / greatest(norm, {floor})) AS embedding)
    FROM (SELECT *, {NORM} AS norm FROM ({source_sql}))"""


def embed_sql(source_sql: str, keys: str, fit_sql: str = PROFILES) -> str:
    """Build a query that encodes features with the saved model into `keys` and a normalized `embedding`."""
    vectors_sql = f"{preprocessing_ctes(fit_sql, source_sql, ALL_BUCKETS)} SELECT {keys}, vector FROM encoded"
    embeddings_sql = f"SELECT {keys}, vector AS embedding FROM ({forward_pass_sql(vectors_sql, keys, 3)})"
    return f"SELECT {keys}, embedding FROM ({l2_normalize_sql(embeddings_sql)})"


STORED_EMBEDDINGS = embed_sql(DEDUPLICATED_PROFILES, "account_id")
INCOMING_EMBEDDINGS = embed_sql(LATEST_LINES, "account_id, line_id")
MERGED_EMBEDDINGS = f"""
SELECT account_id, coalesce(delivered.embedding, stored.embedding) AS embedding, line_id
FROM ({STORED_EMBEDDINGS}) stored FULL JOIN ({INCOMING_EMBEDDINGS}) delivered USING (account_id)"""

EMBEDDING_STORE = (
    f"SELECT account_id, {explode_vector_sql('embedding')} FROM ({STORED_EMBEDDINGS})"
)
EMBEDDING_UPSERT = f"SELECT account_id, {explode_vector_sql('embedding')}, line_id FROM ({MERGED_EMBEDDINGS})"

WELL_FORMED_EMBEDDINGS = (
    f"FROM saved_embeddings WHERE len(embedding) = 32 AND {ALL_FINITE}"
)
NORMALIZE_EMBEDDINGS = f"""
SELECT account_id, {explode_vector_sql("embedding")}, norm FROM ({l2_normalize_sql(WELL_FORMED_EMBEDDINGS)})"""

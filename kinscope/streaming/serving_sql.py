"""DuckDB SQL for the expected output of the look-alike streams once all input is processed."""

from kinscope.plans.embeddings_sql import INCOMING_EMBEDDINGS, WELL_FORMED_EMBEDDINGS
from kinscope.plans.lookalikes_sql import REQUESTED_QUERIES, neighbors_sql
from kinscope.plans.profiles_sql import explode_vector_sql

LATEST_EMBEDDINGS = f"""
SELECT account_id, {explode_vector_sql("embedding")}, line_id FROM ({INCOMING_EMBEDDINGS})"""

ANSWERS = f"""
SELECT request_id, ranked.*
FROM (SELECT DISTINCT request_id, account_id AS query_id FROM lookalike_requests)
JOIN ({neighbors_sql(WELL_FORMED_EMBEDDINGS, REQUESTED_QUERIES)}) ranked USING (query_id)"""

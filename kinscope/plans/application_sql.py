"""DuckDB reference queries for searches that run on the source tables without training."""

from kinscope.plans.embeddings_sql import embed_sql
from kinscope.plans.features_sql import ACCOUNT_FEATURES
from kinscope.plans.lookalikes_sql import REQUESTED_QUERIES, neighbors_sql
from kinscope.plans.profiles_sql import ROOT_PROFILES, preprocessing_ctes

LOOKALIKES_SAVED_MODEL = neighbors_sql(
    embed_sql(ROOT_PROFILES, "account_id", ACCOUNT_FEATURES), REQUESTED_QUERIES
)

LOOKALIKES_BY_FEATURES = neighbors_sql(
    f"""{preprocessing_ctes(ACCOUNT_FEATURES, ROOT_PROFILES)}
    SELECT account_id, vector AS embedding FROM encoded""",
    REQUESTED_QUERIES,
)

"""DuckDB SQL implementations of the feature file ingestion jobs."""

from kinscope.plans.features_sql import for_each_column
from kinscope.schemas import FEATURE_TABLE

DEDUPLICATED_PROFILES = """
SELECT * EXCLUDE (profile_id) FROM saved_profiles
QUALIFY profile_id = min(profile_id) OVER (PARTITION BY account_id)"""

FEATURE_FILE_CACHE = f"""
SELECT * EXCLUDE (profile_id) REPLACE (
    nullif(company_size, '') AS company_size,
    {for_each_column("wallet_amount, subscription_sum", "if(isnan(@), NULL, @) AS @")})
FROM saved_profiles"""

FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
TYPE_PATTERNS = {"int": r"-?\d+", "bigint": r"-?\d+", "double": r"-?\d+(\.\d+)?"}
TYPED_FIELDS = ", ".join(
    f"TRY_CAST(fields[{position}] AS {data_type}) AS {name}"
    for position, (name, data_type) in enumerate(FEATURE_TABLE.items(), start=1)
)
FIELDS_VALID = " AND ".join(
    f"""(fields[{position}] IS NULL OR regexp_full_match(fields[{position}], '{TYPE_PATTERNS[data_type]}')
         AND isfinite(TRY_CAST(fields[{position}] AS {data_type})::DOUBLE))"""
    for position, data_type in enumerate(FEATURE_TABLE.values(), start=1)
    if data_type in TYPE_PATTERNS
)

FEATURE_FILE_LOAD = f"""
WITH split AS MATERIALIZED (
    SELECT line_id, list_transform(regexp_extract_all(line_text || ',', '{FIELD_PATTERN}', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM profile_lines WHERE regexp_full_match(line_text || ',', '(?:{FIELD_PATTERN}){{16}}'))
SELECT line_id, {TYPED_FIELDS} FROM split WHERE fields[1] IS NOT NULL AND {FIELDS_VALID}"""

LATEST_LINES = f"""
FROM ({FEATURE_FILE_LOAD}) QUALIFY line_id = max(line_id) OVER (PARTITION BY account_id)"""

PROFILE_UPSERT = f"""
WITH stored AS ({DEDUPLICATED_PROFILES}), winners AS ({LATEST_LINES})
SELECT *, NULL::BIGINT AS line_id, 'kept' AS change FROM stored ANTI JOIN winners USING (account_id)
UNION ALL BY NAME
SELECT *, if(account_id IN (SELECT account_id FROM stored), 'replaced', 'inserted') AS change
FROM winners"""

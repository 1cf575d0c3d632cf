"""Imputation, scaling and encoding in DuckDB SQL."""

from kinscope.plans.features_sql import (
    ACCOUNT_FEATURES,
    IS_TOP_BALANCE_WALLET,
    SIZE_BANDS,
    for_each_column,
)
from kinscope.plans.ingest_sql import FEATURE_FILE_LOAD

FLAG_COLUMNS = "is_premium, is_unlimited, subscription_status"
COUNT_COLUMNS = """sub_user, subscription_count, live_interview_count, interview_done,
    pre_recorded_kit_counts, invites_count, jobs_posted"""
MONEY_COLUMNS = "subscription_sum, wallet_amount"
MEASURE_COLUMNS = f"{COUNT_COLUMNS}, {MONEY_COLUMNS}"
NUMERIC_COLUMNS = f"{FLAG_COLUMNS}, {MEASURE_COLUMNS}"
PROFILES = "FROM saved_profiles"
SIZE_CODE = f"coalesce(list_position({SIZE_BANDS}, company_size), 0) - 1"


def _clean_values_sql(query: str) -> str:
    return f"""SELECT * REPLACE (nullif(company_size, '') AS company_size,
        {for_each_column(MONEY_COLUMNS, "if(isfinite(@), greatest(@, 0), NULL) AS @")}) FROM ({query})"""


def _mode_sql(column: str) -> str:
    return f"""(SELECT {column} FROM seen WHERE {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _impute_sql(query: str) -> str:
    impute_exprs = for_each_column(
        f"{NUMERIC_COLUMNS}, company_size, since_last_login",
        "coalesce(given.@, fills.@) AS @",
    )
    return f"SELECT given.* REPLACE ({impute_exprs}) FROM ({query}) given, fills"


def _log_transform_sql(query: str) -> str:
    return f"SELECT * REPLACE ({for_each_column(MONEY_COLUMNS, 'ln(1 + @) AS @')}) FROM ({query})"


def preprocessing_ctes(
    fit_query: str, transform_query: str, buckets: str = "categories"
) -> str:
    """Build a WITH clause that fits statistics on `fit_query` and applies them to `transform_query`.

    The `filled` CTE holds the imputed rows, and `encoded` holds the feature vectors.
    """
    moments = "coalesce(avg(@), 0) AS @_centre, if(min(@) < max(@), stddev_pop(@), 1) AS @_scale"
    return f"""
    WITH seen AS ({_clean_values_sql(fit_query)}),
    fills AS (SELECT {for_each_column(NUMERIC_COLUMNS, "coalesce(avg(@), 0) AS @")},
                     {_mode_sql("company_size")} AS company_size,
                     coalesce({_mode_sql("since_last_login")}, 4) AS since_last_login FROM seen),
    moments AS (SELECT {for_each_column(MEASURE_COLUMNS, moments)},
                       list(DISTINCT since_last_login ORDER BY since_last_login) AS categories
                FROM ({_log_transform_sql(_impute_sql("FROM seen"))})),
    filled AS ({_impute_sql(_clean_values_sql(transform_query))}),
    scaled AS (SELECT logged.* REPLACE ({for_each_column(MEASURE_COLUMNS, "(@ - @_centre) / @_scale AS @")}),
                      {SIZE_CODE} AS size_code,
                      list_transform({buckets}, lambda b: (b = since_last_login)::INT)
                          AS recency_slots
               FROM ({_log_transform_sql("FROM filled")}) logged, moments),
    encoded AS (SELECT *, recency_slots::DOUBLE[] || [size_code, {NUMERIC_COLUMNS}] AS vector
                FROM scaled)"""


def explode_vector_sql(column: str) -> str:
    """Return SELECT expressions that explode a list column into (slot, value) rows."""
    return f"(generate_subscripts({column}, 1) - 1)::INT AS slot, unnest({column}) AS value"


SAVED_PROFILE_CTES = preprocessing_ctes(PROFILES, PROFILES)
IMPUTE_PROFILES = (
    f"{SAVED_PROFILE_CTES} SELECT * EXCLUDE (recorded_interview_count) FROM filled"
)
ENCODE_CATEGORIES = (
    f"{SAVED_PROFILE_CTES} SELECT profile_id, size_code, recency_slots FROM encoded"
)
SCALE_MEASURES = (
    f"{SAVED_PROFILE_CTES} SELECT profile_id, {MEASURE_COLUMNS} FROM encoded"
)
PROFILE_VECTORS = f"{SAVED_PROFILE_CTES} SELECT profile_id, {explode_vector_sql('vector')} FROM encoded"

ROOT_PROFILES = f"FROM ({ACCOUNT_FEATURES}) QUALIFY {IS_TOP_BALANCE_WALLET}"
ACCOUNT_VECTORS = f"""
{preprocessing_ctes(ACCOUNT_FEATURES, ROOT_PROFILES)}
SELECT account_id, {explode_vector_sql("vector")} FROM encoded"""

APPLY_FEATURE_STATS = f"""
{preprocessing_ctes(PROFILES, FEATURE_FILE_LOAD)}
SELECT line_id, account_id, {explode_vector_sql("vector")} FROM encoded"""

COLUMN_ROW = (
    "SELECT '@' AS column_name, (SELECT count(*) - count(@) FROM seen) AS missing_count"
)
MEASURE_ROW = (
    f"UNION ALL {COLUMN_ROW}, NULL, @, NULL, @_centre, @_scale FROM fills, moments"
)
FEATURE_STATS = f"""{SAVED_PROFILE_CTES}
{for_each_column("since_last_login", COLUMN_ROW)}, since_last_login::VARCHAR AS fill_text,
    NULL::DOUBLE AS fill_value, categories, NULL::DOUBLE AS centre, NULL::DOUBLE AS scale
FROM fills, moments
UNION ALL {for_each_column("company_size", f"{COLUMN_ROW}, @, NULL, NULL, NULL, NULL FROM fills")}
{for_each_column(FLAG_COLUMNS, f"UNION ALL {COLUMN_ROW}, NULL, @, NULL, NULL, NULL FROM fills", " ")}
{for_each_column(MEASURE_COLUMNS, MEASURE_ROW, " ")}
"""

COLUMN_DRIFT = """
SELECT '@' AS column_name, saved_count, count(x) AS new_count, saved_mean, avg(x) AS new_mean,
       saved_deviation, (new_mean - saved_mean) / nullif(saved_deviation, 0) AS shift,
       count(*) FILTER (x < lowest OR x > highest) AS outside_count
FROM (SELECT count(@) AS saved_count, avg(@) AS saved_mean, stddev_pop(@) AS saved_deviation,
             min(@) AS lowest, max(@) AS highest FROM saved_profiles WHERE isfinite(@::DOUBLE))
LEFT JOIN (SELECT @ AS x FROM delivered WHERE isfinite(@::DOUBLE)) ON true
GROUP BY saved_count, saved_mean, saved_deviation"""

FEATURE_DRIFT = f"""
WITH delivered AS ({FEATURE_FILE_LOAD})
{for_each_column(f"{NUMERIC_COLUMNS}, recorded_interview_count", COLUMN_DRIFT, " UNION ALL ")}"""

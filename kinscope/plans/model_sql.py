"""The train/validation split and the saved model's forward pass in DuckDB SQL."""

from kinscope.plans.profiles_sql import PROFILES, preprocessing_ctes

ALL_BUCKETS = "[0, 1, 2, 3, 4]"

TRAIN_VALIDATION_SPLIT = """
SELECT profile_id, account_id,
       if(('0x' || left(md5('42:' || account_id), 8))::BIGINT < 0.2 * 2 ** 32,
          'validation', 'train') AS side
FROM saved_profiles"""


def forward_pass_sql(query: str, keys: str, last_layer: int) -> str:
    """Build a query that passes each row's `vector` through saved layers 1 to `last_layer`."""
    for layer in range(1, last_layer + 1):
        output = "bias + list_dot_product(weight, vector)"
        query = f"""
        SELECT {keys}, list({output if layer in (3, 6) else f"greatest({output}, 0)"} ORDER BY unit)
            AS vector
        FROM ({query}),
             (SELECT generate_subscripts(bias, 1) AS unit, unnest(weight) AS weight,
                     unnest(bias) AS bias FROM saved_weights WHERE layer = {layer})
        GROUP BY {keys}"""
    return query


def smooth_l1_sql(error: str) -> str:
    """Return the SQL expression for the smooth L1 loss of `error`."""
    return f"if(abs({error}) < 1, ({error}) ** 2 / 2, abs({error}) - 0.5)"


MODEL_INPUTS = f"""
{preprocessing_ctes(PROFILES, PROFILES, ALL_BUCKETS)} SELECT profile_id, vector FROM encoded"""

RECONSTRUCT_PROFILES = f"""
WITH inputs AS ({MODEL_INPUTS})
SELECT profile_id, (generate_subscripts(inputs.vector, 1) - 1)::INT AS slot,
       unnest(inputs.vector) AS input_value, unnest(outputs.vector) AS output_value
FROM inputs JOIN ({forward_pass_sql("FROM inputs", "profile_id", 6)}) outputs USING (profile_id)"""

RECONSTRUCTION_LOSS = f"""
SELECT coalesce(slot, -1) AS slot, count(input_value) AS value_count,
       avg({smooth_l1_sql("output_value - input_value")}) AS loss,
       avg({smooth_l1_sql("input_value - slot_mean")}) AS baseline_loss
FROM (SELECT *, avg(input_value) OVER (PARTITION BY slot) AS slot_mean
      FROM ({RECONSTRUCT_PROFILES}))
RIGHT JOIN (SELECT range::INT AS slot FROM range(18)) USING (slot)
GROUP BY ROLLUP (slot)"""

UNUSUAL_PROFILES = f"""
SELECT row_number() OVER (ORDER BY round(loss, 9) DESC, profile_id)::INT AS rank,
       profile_id, account_id, loss, worst_slot
FROM (SELECT profile_id, avg({smooth_l1_sql("output_value - input_value")}) AS loss,
             first(slot ORDER BY abs(output_value - input_value) DESC, slot) AS worst_slot
      FROM ({RECONSTRUCT_PROFILES}) GROUP BY 1)
JOIN saved_profiles USING (profile_id)
QUALIFY rank <= 100"""

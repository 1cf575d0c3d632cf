"""Autoencoder batch inference, and conversion of model weights to and from a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.types import StructType

from kinscope.functions.matrices import to_list_array, to_matrix, normalize_rows
from kinscope.functions.network import OUTPUT_LAYER, Autoencoder, smooth_l1
from kinscope.functions.vectors import NORM_FLOOR, double_literal
from kinscope.operators.joins import union_all
from kinscope.session import create_small_dataframe

WEIGHTS_SCHEMA = "layer int, in_width int, out_width int, weight array<array<double>>, bias array<double>"


def build_weights_table(spark: SparkSession, model: Autoencoder) -> DataFrame:
    """Serialize the model as one row per layer; `weight` has one inner list per output unit."""
    rows = (
        {
            "layer": layer_number,
            "in_width": model.widths[layer_number - 1],
            "out_width": model.widths[layer_number],
            "weight": layer[:-1].T.tolist(),
            "bias": layer[-1].tolist(),
        }
        for layer_number, layer in enumerate(model.layers(), start=1)
    )
    return create_small_dataframe(spark, rows, WEIGHTS_SCHEMA).coalesce(1)


def read_model(weights: DataFrame, width: int) -> Autoencoder:
    """Load a model from a weights table, validating that it is complete, finite and matches `width`."""
    rows = weights.select("layer", "weight", "bias").take(OUTPUT_LAYER + 1)
    if sorted(row.layer for row in rows) != list(range(1, OUTPUT_LAYER + 1)):
        raise ValueError(
            f"the weights must hold each of the layers 1 to {OUTPUT_LAYER} once"
        )
    widths, parameter_blocks = [width], []
    for layer, weight, bias in sorted(rows):
        if len(weight) != len(bias) or any(
            len(unit_weights) != widths[-1] for unit_weights in weight
        ):
            raise ValueError(
                f"layer {layer} does not fit an input of width {widths[-1]}"
            )
        widths.append(len(bias))
        parameter_blocks += [np.array(weight, float).T.ravel(), np.array(bias, float)]
    model = Autoencoder(tuple(widths), np.concatenate(parameter_blocks))
    if widths[-1] != width or not np.isfinite(model.parameters).all():
        raise ValueError(
            f"the weights must be finite and end in a layer of width {width}"
        )
    return model


def encode_rows(vectors: DataFrame, model: Autoencoder) -> DataFrame:
    """Replace each row's `vector` with its latent `code`."""

    def encode(inputs: np.ndarray) -> list[pa.Array]:
        return [to_list_array(model.encode(inputs))]

    return _map_vectors(vectors, model.widths[0], encode, "code array<double>")


def embed_rows(vectors: DataFrame, model: Autoencoder) -> DataFrame:
    """Replace each row's `vector` with its `embedding`, the L2-normalized latent code."""

    def embed(inputs: np.ndarray) -> list[pa.Array]:
        return [to_list_array(normalize_rows(model.encode(inputs), NORM_FLOOR))]

    return _map_vectors(vectors, model.widths[0], embed, "embedding array<double>")


def reconstruct_rows(vectors: DataFrame, model: Autoencoder) -> DataFrame:
    """Add a `reconstruction` column with the model's output for each `vector`."""

    def reconstruct(inputs: np.ndarray) -> list[pa.Array]:
        return [to_list_array(inputs), to_list_array(model.reconstruct(inputs))]

    output_ddl = "vector array<double>, reconstruction array<double>"
    return _map_vectors(vectors, model.widths[0], reconstruct, output_ddl)


def row_losses(vectors: DataFrame, model: Autoencoder) -> DataFrame:
    """Replace each `vector` with its mean `loss` and `worst_slot`, the first index of its largest error."""

    def compute_losses(inputs: np.ndarray) -> list[np.ndarray]:
        error = model.reconstruct(inputs) - inputs
        return [
            smooth_l1(error).mean(axis=1),
            abs(error).argmax(axis=1).astype(np.int32),
        ]

    return _map_vectors(
        vectors, model.widths[0], compute_losses, "loss double, worst_slot int"
    )


def _map_vectors(
    vectors: DataFrame,
    width: int,
    batch_fn: Callable[[np.ndarray], list],
    output_ddl: str,
) -> DataFrame:
    """Apply `batch_fn` to each batch's matrix, replacing `vector` with the columns in `output_ddl`."""
    passthrough_schema = vectors.drop("vector").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])
    passthrough_names = passthrough_schema.fieldNames()
    output_names = schema.fieldNames()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = batch_fn(to_matrix(batch["vector"], width))
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *outputs], output_names
            )

    return vectors.mapInArrow(transform, schema)


def reconstruction_slots(vectors: DataFrame, model: Autoencoder) -> DataFrame:
    """Explode each vector into one row per `slot`, with its `input_value` and model `output_value`."""
    passthrough_names = [name for name in vectors.columns if name != "vector"]
    return (
        reconstruct_rows(vectors, model)
        .selectExpr(
            *passthrough_names,
            "reconstruction",
            "posexplode(vector) AS (slot, input_value)",
        )
        .selectExpr(
            *passthrough_names,
            "slot",
            "input_value",
            "reconstruction[slot] AS output_value",
        )
    )


def reconstruction_loss(vectors: DataFrame, model: Autoencoder) -> DataFrame:
    """Compute mean loss per slot and overall (slot -1), with a baseline that predicts each slot's mean."""
    vectors = vectors.select("vector")
    slots = range(model.widths[0])
    means = vectors.selectExpr(
        *(f"coalesce(avg(vector[{slot}]), 0)" for slot in slots)
    ).first()
    slot_mean = f"array({', '.join(map(double_literal, means))})[slot]"
    losses = reconstruction_slots(vectors, model).selectExpr(
        "slot",
        f"{_smooth_l1_sql('output_value - input_value')} AS loss",
        f"{_smooth_l1_sql(f'input_value - {slot_mean}')} AS baseline_loss",
    )
    averages = [avg(name).alias(name) for name in ("loss", "baseline_loss")]
    all_slots = create_small_dataframe(
        vectors.sparkSession, ({"slot": slot} for slot in slots), "slot int"
    )
    grouped = union_all([losses, all_slots.coalesce(1)]).groupBy("slot")
    per_slot = grouped.agg(count("loss").alias("value_count"), *averages)
    with_total = per_slot.rollup("slot").agg(
        F.sum("value_count").alias("value_count"), *averages
    )
    return with_total.fillna(-1, "slot")


def _smooth_l1_sql(error: str) -> str:
    return f"if(abs({error}) < 1, pow({error}, 2) / 2, abs({error}) - 0.5D)"

"""Persisted pipeline stages between the feature table and search: statistics, model and embeddings.

Each stage takes its input as a callable, which is invoked only if the stage has to be built. To
invalidate a stage whenever its input is rebuilt, include the input's `stamp` in its folder name.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kinscope.functions.network import Autoencoder
from kinscope.operators.autoencoder import embed_rows, build_weights_table
from kinscope.operators.preprocessing import fit_feature_stats, stats_to_dataframe
from kinscope.operators.training import (
    DEFAULT_TRAINING,
    TrainedModel,
    TrainingSet,
    TrainingSettings,
    train_autoencoder,
)
from kinscope.sources.saved import UpsertTable, SnapshotTable
from kinscope.sources.workspace import compute_fingerprint


class SavedModel(NamedTuple):
    """Tables holding the best epoch's weights and the per-epoch loss history."""

    weights: SnapshotTable
    history: SnapshotTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "SavedModel":
        """Return a handle to the model in `folder`, which may not have been saved yet."""
        return cls(
            SnapshotTable(spark, f"{folder}/weights"),
            SnapshotTable(spark, f"{folder}/history"),
        )

    def save(self, trained: TrainedModel) -> None:
        """Save the model. Weights are written last, so their presence implies a complete history."""
        self.history.save(trained.history_table(self.history.spark))
        self.weights.save(build_weights_table(self.weights.spark, trained.model))


def load_or_fit_feature_stats(
    spark: SparkSession,
    folder: str,
    features: Callable[[], DataFrame],
    fit: bool = True,
    overdrafts: bool = False,
) -> SnapshotTable:
    """Load statistics from `folder`. If missing, fit them, or raise FileNotFoundError if `fit` is false."""
    table = SnapshotTable(spark, folder)
    if not table.exists():
        if not fit:
            raise FileNotFoundError(
                f"no statistics are saved in {folder}, and fitting is off"
            )
        table.save(stats_to_dataframe(spark, fit_feature_stats(features(), overdrafts)))
    return table


def load_or_train_model(
    spark: SparkSession,
    folder: str,
    data: Callable[[], TrainingSet],
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> SavedModel:
    """Load the model for these settings from `folder`, starting or resuming training if it is missing."""
    model = SavedModel.at(spark, f"{folder}/{compute_fingerprint(settings)}")
    if not model.weights.exists():
        model.save(train_autoencoder(data(), settings, f"{folder}/progress"))
    return model


def load_or_build_embeddings(
    spark: SparkSession,
    folder: str,
    vectors: Callable[[], DataFrame],
    model: Callable[[], Autoencoder],
) -> UpsertTable:
    """Load the (account_id, embedding) table from `folder`, building it from `vectors()` if missing."""
    table = UpsertTable(spark, folder, ["account_id"])
    if not table.exists():
        table.upsert(embed_rows(vectors(), model()))
    return table

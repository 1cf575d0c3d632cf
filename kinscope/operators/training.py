"""Distributed autoencoder training with parameter averaging.

Scheduling overhead would dominate with one Spark job per 32-row batch. Instead, each shard runs one
epoch of mini-batch Adam from the same state, and the results are averaged, weighted by row count
(Zinkevich et al., 2010; McMahan et al., 2017). Only weights and loss sums leave the executors.
"""

import io
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil, isfinite
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from kinscope.functions.network import Autoencoder, adam_update, smooth_l1
from kinscope.functions.sampling import portable_uniform_hash
from kinscope.operators.shards import ShardedVectors
from kinscope.rules import EMBEDDING_WIDTH
from kinscope.session import create_small_dataframe
from kinscope.sources.files import find_files, read_bytes, write_bytes
from kinscope.sources.workspace import compute_fingerprint

log = logging.getLogger(__name__)

VALIDATION_FRACTION = 0.2
SEED = 42
HISTORY_SCHEMA = "epoch int, train_loss double, validation_loss double, stale_epochs int, is_best boolean"
# Rows per chunk when accumulating a full-batch gradient.
GRADIENT_CHUNK_ROWS = 192


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Training stops after `epochs`, or `patience` epochs past the best one."""

    code_width: int = EMBEDDING_WIDTH
    epochs: int = 100
    patience: int = 5
    batch_size: int = 32
    learning_rate: float = 1e-3
    weight_decay: float = 1e-5
    dropout: float = 0.2
    seed: int = SEED


DEFAULT_TRAINING = TrainingSettings()


class EpochMetrics(NamedTuple):
    """An epoch's mean losses and the number of consecutive epochs without improvement."""

    epoch: int
    train_loss: float
    validation_loss: float
    stale_epochs: int


class TrainedModel(NamedTuple):
    """The model from the best epoch and the full loss history."""

    model: Autoencoder
    history: list[EpochMetrics]

    @property
    def best(self) -> EpochMetrics:
        """The first epoch with the lowest validation loss."""
        return min(self.history, key=lambda epoch: epoch.validation_loss)

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch, with `is_best` flagging the one whose weights were kept."""
        rows = (
            {**epoch._asdict(), "is_best": epoch == self.best} for epoch in self.history
        )
        return create_small_dataframe(spark, rows, HISTORY_SCHEMA).coalesce(1)


def train_validation_split(
    df: DataFrame,
    key: str = "account_id",
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a `side` column of 'train' or 'validation', based on a hash of the key.

    Rows with the same key share a split, which stays stable as the table grows or is reordered.
    """
    is_validation = portable_uniform_hash(key, seed) < fraction
    return df.withColumn("side", when(is_validation, "validation").otherwise("train"))


class TrainingSet:
    """Vectors (account_id, `key`, vector), split by account and sharded for reuse across models."""

    def __init__(
        self,
        vectors: DataFrame,
        key: str,
        width: int,
        fraction: float = VALIDATION_FRACTION,
    ) -> None:
        self.spark = vectors.sparkSession
        self.width = width
        split_df = train_validation_split(vectors, fraction=fraction)
        row_count, val_count = split_df.selectExpr(
            "count(*)", "count_if(side = 'validation')"
        ).first()
        if not row_count:
            raise ValueError("there are no rows to train on")
        # Append two flags to each vector: used for training, and used for validation.
        val_predicate = (
            "side = 'validation'"
            if 0 < val_count < row_count
            else _fallback_validation_predicate(split_df, val_count > 0)
        )
        flags = (
            f"int(NOT ({val_predicate})), int({val_predicate})"
            if val_predicate
            else "1, 1"
        )
        flagged_df = split_df.selectExpr(
            key, f"concat(vector, array({flags})) AS vector"
        )
        self.shards = ShardedVectors(flagged_df, key, width + 2, row_count)

    def baseline_loss(self) -> float:
        """Return the validation loss of always predicting each dimension's training mean."""

        def sum_training_vectors(_: int, matrix: np.ndarray) -> np.ndarray:
            rows = _split_shard(matrix)[0]
            return np.append(rows.sum(axis=0), len(rows))

        def sum_validation_loss(_: int, matrix: np.ndarray) -> np.ndarray:
            rows = _split_shard(matrix)[1]
            return np.array([smooth_l1(rows - sums[:-1] / sums[-1]).sum(), rows.size])

        sums = self.shards.total(sum_training_vectors)
        loss, num_values = self.shards.total(sum_validation_loss)
        return float(loss / num_values)


def _fallback_validation_predicate(
    vectors: DataFrame, all_validation: bool
) -> str | None:
    """Return a holdout predicate that moves the account nearest the cutoff to the empty split."""
    account_hashes = vectors.select(
        "account_id", portable_uniform_hash("account_id", SEED).alias("draw")
    ).distinct()
    nearest = account_hashes.orderBy(
        "draw", "account_id", ascending=not all_validation
    ).take(2)
    if len(nearest) < 2:
        log.warning("there is only one account, so nothing is held out from training")
        return None
    return f"account_id {'<>' if all_validation else '='} {nearest[0].account_id}"


def train_autoencoder(
    data: TrainingSet,
    settings: TrainingSettings = DEFAULT_TRAINING,
    progress_dir: str | None = None,
) -> TrainedModel:
    """Train from a seeded random initialization, with early stopping on validation loss.

    With `progress_dir`, each completed epoch is checkpointed there. A restart resumes from the
    latest checkpoint and produces exactly the same result as an uninterrupted run.
    """
    initial_model = Autoencoder.random(data.width, settings.code_width, settings.seed)
    progress = _Progress(
        _init_adam_state(initial_model).astype(np.float32), initial_model.parameters, []
    )
    if progress_dir:
        progress_dir += (
            f"/{compute_fingerprint(settings, data.width, data.shards.row_count)}"
        )
        progress = _load_checkpoint(data.spark, progress_dir) or progress

    # Each job validates the previous epoch and trains the next, halving the job count.
    run_epoch = partial(_run_epoch, data.shards, initial_model.widths, settings)
    result = None
    with _async_checkpoint_writer(data.spark, progress_dir) as save:
        while not progress.is_final(settings):
            result = result or run_epoch(progress.state, len(progress.history) + 1)
            next_result = run_epoch(result.state, len(progress.history) + 2)
            progress = progress.after(
                result.state, result.train_loss, next_result.loss_before
            )
            result = next_result
            log.info(
                "epoch %d: loss %.6f, validation loss %.6f", *progress.history[-1][:3]
            )
            save(progress)
    return TrainedModel(
        Autoencoder(initial_model.widths, progress.best.astype(float)), progress.history
    )


def fine_tune(
    shards: ShardedVectors,
    model: Autoencoder,
    steps: int,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> tuple[Autoencoder, list[float]]:
    """Apply `steps` Adam updates using the exact full-batch gradient, without dropout.

    Returns the updated model and the loss after 0, 1, ... `steps` updates.
    """
    if not shards.row_count:
        raise ValueError("there are no rows to train on")
    state, losses = _init_adam_state(model), []
    for step in range(steps + 1):
        model = Autoencoder(model.widths, state[0].copy())
        sums = shards.total(partial(_shard_gradient, model), bulky=True)
        means = sums / (shards.row_count * shards.width)
        losses.append(float(means[0]))
        log.info("after %d updates: loss %.6f", step, losses[-1])
        adam_update(
            state, means[1:], step + 1, settings.learning_rate, settings.weight_decay
        )
    return model, losses


def _init_adam_state(model: Autoencoder) -> np.ndarray:
    return np.pad(model.parameters[None], ((0, 2), (0, 0)))


def _split_shard(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return matrix[matrix[:, -2] == 1, :-2], matrix[matrix[:, -1] == 1, :-2]


def _shard_gradient(model: Autoencoder, _: int, matrix: np.ndarray) -> np.ndarray:
    chunks = np.array_split(matrix, ceil(len(matrix) / GRADIENT_CHUNK_ROWS))
    return sum(np.append(*model.loss_and_gradient(chunk)) for chunk in chunks)


class _EpochResult(NamedTuple):
    """An epoch's initial validation loss, training loss and final Adam state."""

    loss_before: float
    train_loss: float
    state: np.ndarray


def _run_epoch(
    shards: ShardedVectors,
    widths: tuple,
    settings: TrainingSettings,
    state: np.ndarray,
    epoch: int,
) -> _EpochResult:
    """Validate `state`, then train it for one epoch on all shards in parallel."""
    sums = shards.total(
        partial(_run_shard_epoch, widths, settings, state, epoch), bulky=True
    )
    val_loss, num_val_values, train_loss, num_train_values = sums[:4].tolist()
    if not isfinite(val_loss + train_loss):
        raise FloatingPointError(f"training diverged by epoch {epoch}")
    averaged_state = (
        (sums[4:] / num_train_values).astype(np.float32).reshape(state.shape)
    )
    return _EpochResult(
        val_loss / num_val_values, train_loss / num_train_values, averaged_state
    )


def _run_shard_epoch(
    widths: tuple,
    settings: TrainingSettings,
    state: np.ndarray,
    epoch: int,
    shard: int,
    matrix: np.ndarray,
) -> np.ndarray:
    """Run one epoch on a shard; return loss sums and value counts, then the size-weighted state."""
    train_rows, val_rows = _split_shard(matrix)
    initial_model = Autoencoder(widths, state[0].astype(float))
    val_loss = smooth_l1(initial_model.reconstruct(val_rows) - val_rows).sum()

    rng = np.random.default_rng([settings.seed, epoch, shard])
    train_rows = train_rows[rng.permutation(len(train_rows))].astype(np.float32)
    state = state.copy()
    model = Autoencoder(widths, state[0])
    train_loss = 0.0
    # The pass after the final epoch only runs validation.
    offsets = range(
        0, len(train_rows) if epoch <= settings.epochs else 0, settings.batch_size
    )
    for step, offset in enumerate(offsets, start=(epoch - 1) * len(offsets) + 1):
        batch = train_rows[offset : offset + settings.batch_size]
        keep_mask = rng.random((widths[1], len(batch)), np.float32) >= settings.dropout
        dropout_mask = keep_mask / np.float32(1 - settings.dropout)
        batch_loss, gradient = model.loss_and_gradient(batch, dropout_mask)
        train_loss += batch_loss
        gradient /= batch.size
        adam_update(
            state, gradient, step, settings.learning_rate, settings.weight_decay
        )
    return np.append(
        [val_loss, val_rows.size, train_loss, train_rows.size],
        state.astype(float) * train_rows.size,
    )


class _Progress(NamedTuple):
    """State needed to resume training: Adam state, best parameters and epoch history."""

    state: np.ndarray
    best: np.ndarray
    history: list[EpochMetrics]

    def is_final(self, settings: TrainingSettings) -> bool:
        should_stop_early = (
            bool(self.history) and self.history[-1].stale_epochs >= settings.patience
        )
        return should_stop_early or len(self.history) >= settings.epochs

    def after(
        self, state: np.ndarray, train_loss: float, validation_loss: float
    ) -> "_Progress":
        improved = all(
            validation_loss < epoch.validation_loss for epoch in self.history
        )
        stale_epochs = 0 if improved else self.history[-1].stale_epochs + 1
        metrics = EpochMetrics(
            len(self.history) + 1, train_loss, validation_loss, stale_epochs
        )
        return _Progress(
            state, state[0] if improved else self.best, [*self.history, metrics]
        )


@contextmanager
def _async_checkpoint_writer(
    spark: SparkSession, folder: str | None
) -> Iterator[Callable]:
    """Yield a function that checkpoints an epoch while the next runs. Write errors propagate."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = []

        def save(progress: _Progress) -> None:
            while pending:
                pending.pop().result()
            if folder:
                pending.append(pool.submit(_save_checkpoint, spark, folder, progress))

        yield save
        while pending:
            pending.pop().result()


def _save_checkpoint(spark: SparkSession, folder: str, progress: _Progress) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **progress._asdict())
    write_bytes(
        spark, f"{folder}/epoch-{len(progress.history):06d}.npz", buffer.getvalue()
    )


def _load_checkpoint(spark: SparkSession, folder: str) -> _Progress | None:
    paths = find_files(spark, folder, "epoch-*.npz")
    if not paths:
        return None
    checkpoint = np.load(io.BytesIO(read_bytes(spark, paths[-1])))
    rows = checkpoint["history"].tolist()
    history = [
        EpochMetrics(int(epoch), *losses, int(stale)) for epoch, *losses, stale in rows
    ]
    return _Progress(checkpoint["state"], checkpoint["best"], history)

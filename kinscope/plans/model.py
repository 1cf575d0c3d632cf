"""Training, tuning and evaluating the autoencoder on the saved profiles."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinscope.operators import autoencoder, training
from kinscope.operators.artifacts import SavedModel, load_or_train_model
from kinscope.operators.ranking import order_by_score_desc, top_k
from kinscope.operators.shards import ShardedVectors
from kinscope.operators.training import TrainingSettings
from kinscope.plans.book import SavedArtifacts
from kinscope.session import run_concurrently, create_small_dataframe
from kinscope.sources.saved import SnapshotTable
from kinscope.sources.workspace import resolve_work_folder

FINE_TUNE_STEPS = 10
LATENT_DIMS = (8, 16, 32)
NUM_UNUSUAL_PROFILES = 100
WIDTH_REPORT_SCHEMA = (
    "code_width int, parameter_count bigint, best_epoch int, epochs_run int, "
    "validation_loss double, baseline_loss double, chosen boolean"
)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each saved profile to 'train' or 'validation', holding out 20% of accounts."""
    profiles = SavedArtifacts(spark, data_dir).profiles
    return training.train_validation_split(profiles.select("profile_id", "account_id"))


def autoencoder_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seed: int = training.SEED,
) -> DataFrame:
    """Return the best epoch's weights, one row per layer, training only if no model is saved."""
    return _load_or_train_model(spark, data_dir, work_dir, seed).weights.load()


def autoencoder_early_stopping(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seed: int = training.SEED,
) -> DataFrame:
    """Return the per-epoch loss history, up to the epoch at which training stopped."""
    return _load_or_train_model(spark, data_dir, work_dir, seed).history.load()


def _load_or_train_model(
    spark: SparkSession, data_dir: str, work_dir: str | None, seed: int
) -> SavedModel:
    artifacts = SavedArtifacts(spark, data_dir, resolve_work_folder(spark, work_dir))
    model_dir = f"{artifacts.work_dir}/profile_model"
    return load_or_train_model(
        spark, model_dir, artifacts.training_set, TrainingSettings(seed=seed)
    )


def autoencoder_fine_tune(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    steps: int = FINE_TUNE_STEPS,
) -> DataFrame:
    """Fine-tune the saved model and return the loss after each full-batch update.

    The tuned weights are saved separately from the original model.
    """
    artifacts = SavedArtifacts(spark, data_dir)
    vectors = artifacts.model_inputs(artifacts.profiles, ["profile_id"])
    shards = ShardedVectors(vectors, "profile_id", artifacts.model.widths[0])
    tuned_model, losses = training.fine_tune(shards, artifacts.model, steps)
    weights_table = SnapshotTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/tuned_weights"
    )
    weights_table.save(autoencoder.build_weights_table(spark, tuned_model))
    rows = ({"step": step, "loss": loss} for step, loss in enumerate(losses))
    return create_small_dataframe(spark, rows, "step int, loss double")


def embedding_width_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    code_widths: Sequence[int] = LATENT_DIMS,
) -> DataFrame:
    """Train one model per latent dimension concurrently on the same split and report metrics.

    The model with the lowest validation loss is saved.
    """
    artifacts = SavedArtifacts(spark, data_dir, resolve_work_folder(spark, work_dir))
    training_set = artifacts.training_set()
    search_dir = f"{artifacts.work_dir}/width_search"
    latent_dims = sorted(set(code_widths))
    trials = (
        partial(
            training.train_autoencoder,
            training_set,
            TrainingSettings(dim),
            f"{search_dir}/progress",
        )
        for dim in latent_dims
    )
    baseline_loss, *results = run_concurrently(
        spark, [training_set.baseline_loss, *trials]
    )
    best_result = min(results, key=lambda result: result.best.validation_loss)
    SavedModel.at(spark, search_dir).save(best_result)
    report = (
        {
            "code_width": dim,
            "parameter_count": result.model.parameters.size,
            "best_epoch": result.best.epoch,
            "epochs_run": len(result.history),
            "validation_loss": result.best.validation_loss,
            "baseline_loss": baseline_loss,
            "chosen": result is best_result,
        }
        for dim, result in zip(latent_dims, results)
    )
    return create_small_dataframe(spark, report, WIDTH_REPORT_SCHEMA)


def reconstruct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input value and the saved model's reconstruction for each profile and slot."""
    artifacts = SavedArtifacts(spark, data_dir)
    vectors = artifacts.model_inputs(artifacts.profiles, ["profile_id"])
    return autoencoder.reconstruction_slots(vectors, artifacts.model)


def reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's loss with a mean baseline, per slot and overall (slot -1)."""
    artifacts = SavedArtifacts(spark, data_dir)
    return autoencoder.reconstruction_loss(
        artifacts.model_inputs(artifacts.profiles, []), artifacts.model
    )


def unusual_profiles(
    spark: SparkSession, data_dir: str, count: int = NUM_UNUSUAL_PROFILES
) -> DataFrame:
    """Return the profiles with the highest reconstruction loss under the saved model.

    Look-alike results are least reliable for these profiles.
    """
    artifacts = SavedArtifacts(spark, data_dir)
    vectors = artifacts.model_inputs(artifacts.profiles, ["profile_id", "account_id"])
    losses = autoencoder.row_losses(vectors, artifacts.model)
    return top_k(losses, order_by_score_desc("loss", "profile_id"), count)

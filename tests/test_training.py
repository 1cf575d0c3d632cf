"""Tests for autoencoder training: gradients, early stopping, checkpointing and model quality."""

from dataclasses import replace

import numpy as np
import pytest

from kinscope.functions.network import Autoencoder
from kinscope.operators import artifacts, shards, training
from kinscope.operators.autoencoder import read_model, build_weights_table
from kinscope.operators.training import TrainingSet, TrainingSettings, train_autoencoder
from kinscope.plans import evaluation, model, model_sql, profiles_sql
from kinscope.plans.book import SavedArtifacts
from kinscope.sources.saved import SnapshotTable
from tests.support import fail, make_df, read_rows, run_sql, collect_sorted_rows

SHORT_TRAINING_SETTINGS = TrainingSettings(epochs=4)


def compute_huber_loss(error):
    return np.where(abs(error) < 1, error**2 / 2, abs(error) - 0.5).mean()


def compute_activations(layers, inputs):
    """Return the input and each layer's output, given (weight, bias) pairs in table layout."""
    activations = [inputs]
    for layer_num, (weight, bias) in enumerate(layers, start=1):
        output = activations[-1] @ np.transpose(weight) + bias
        activations.append(output if layer_num % 3 == 0 else output.clip(0))
    return activations


def compute_reconstruction_loss(weights_df, inputs):
    return compute_huber_loss(
        compute_activations(
            [layer[-2:] for layer in collect_sorted_rows(weights_df)], inputs
        )[-1]
        - inputs
    )


def load_profile_matrix(data_dir, split="%"):
    sql = f"""{profiles_sql.SAVED_PROFILE_CTES} SELECT vector FROM encoded
        JOIN ({model_sql.TRAIN_VALIDATION_SPLIT}) USING (profile_id) WHERE side LIKE '{split}'"""
    return np.array(run_sql(sql, data_dir)["vector"].to_pylist())


def make_random_vectors_df(spark, num_rows):
    rows = enumerate(np.random.default_rng(1).normal(size=(num_rows, 4)).tolist())
    return make_df(spark, "account_id bigint, vector array<double>", rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = Autoencoder.random(5, 3)
    inputs = rng.normal(size=(7, 5)) * 2
    dropout = (rng.random((128, 7)) > 0.2) / 0.8
    gradient = net.loss_and_gradient(inputs, dropout)[1]
    for delta in rng.normal(scale=1e-8, size=(10, len(gradient))):
        plus, minus = (
            replace(net, parameters=net.parameters + sign * delta) for sign in (1, -1)
        )
        loss_diff = (
            plus.loss_and_gradient(inputs, dropout)[0]
            - minus.loss_and_gradient(inputs, dropout)[0]
        )
        assert loss_diff == pytest.approx(2 * gradient @ delta, rel=1e-4)


def test_embeddings_are_independent_of_batch_size_and_row_position():
    net = Autoencoder.random(18)
    row = np.random.default_rng(0).normal(size=18)
    embeddings = np.concatenate(
        [net.encode(np.tile(row, (size, 1))) for size in (1, 7, 1_001)]
    )
    assert len(np.unique(embeddings, axis=0)) == 1


def test_split_holds_out_20_percent_of_each_account_id_range(spark):
    split_df = training.train_validation_split(spark.range(20_000).toDF("account_id"))
    val_df = split_df.filter("side = 'validation'").selectExpr(
        "account_id DIV 10000 AS half"
    )
    assert dict(collect_sorted_rows(val_df.groupBy("half").count())) == pytest.approx(
        {0: 2000, 1: 2000}, abs=200
    )


def test_tree_aggregation_preserves_shard_totals(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 10)
    monkeypatch.setattr(shards, "FAN_IN", 3)
    vectors_df = spark.range(200).selectExpr("id", "array(double(id), 1D) AS vector")
    sharded = shards.ShardedVectors(vectors_df, "id", 2)
    assert sharded.count == 20
    assert sharded.total(lambda _, matrix: matrix.sum(axis=0)).tolist() == [19_900, 200]


def test_rows_collected_to_driver_do_not_grow_with_shard_count(spark, monkeypatch):
    vectors_df = make_random_vectors_df(spark, 240)
    collected_counts = []
    to_arrow = type(vectors_df).toArrow

    def to_arrow_spy(df):
        collected_counts.append(len(table := to_arrow(df)))
        return table

    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 30)
    monkeypatch.setattr(type(vectors_df), "toArrow", to_arrow_spy)
    dataset = TrainingSet(vectors_df, "account_id", 4)
    settings = TrainingSettings(epochs=1)
    tree_run = train_autoencoder(dataset, settings)
    assert dataset.shards.count == 8 and collected_counts == [1, 1]

    monkeypatch.setattr(shards, "BULKY_FAN_IN", 8)
    direct_run = train_autoencoder(dataset, settings)
    assert tree_run.history == direct_run.history
    assert (tree_run.model.parameters == direct_run.model.parameters).all()


def test_early_stopping_saves_best_epoch_and_reuses_trained_model(
    spark, medium_dir, tmp_path, monkeypatch
):
    history = collect_sorted_rows(
        model.autoencoder_early_stopping(spark, medium_dir, str(tmp_path))
    )
    monkeypatch.setattr(artifacts, "train_autoencoder", fail)
    weights_df = model.autoencoder_train(spark, "/no/such/tables", str(tmp_path))

    epochs, _, losses, epochs_since_best, is_best = zip(*history)
    assert epochs == tuple(range(1, len(history) + 1))
    assert epochs_since_best == tuple(
        n - np.argmin(losses[: n + 1]) for n in range(len(history))
    )
    assert 5 not in epochs_since_best[:-1] and (
        epochs_since_best[-1] == 5 or len(history) == 100
    )
    assert (
        np.flatnonzero(is_best).tolist() == [np.argmin(losses)]
        and min(losses) < losses[0]
    )
    assert compute_reconstruction_loss(
        weights_df, load_profile_matrix(medium_dir, "validation")
    ) == pytest.approx(min(losses))

    inputs = load_profile_matrix(medium_dir)
    assert [layer[1] for layer in collect_sorted_rows(weights_df)] == [
        18,
        128,
        64,
        32,
        64,
        128,
    ]
    assert (
        compute_reconstruction_loss(weights_df, inputs)
        < compute_huber_loss(inputs - inputs.mean(axis=0)) / 3
    )


def test_resuming_from_checkpoint_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    vectors_df = make_random_vectors_df(spark, 300)
    uninterrupted = train_autoencoder(
        TrainingSet(vectors_df, "account_id", 4), SHORT_TRAINING_SETTINGS
    )

    dataset = TrainingSet(vectors_df.repartition(5), "account_id", 4)
    logged_epochs = []

    def fail_once_at_epoch_three(_message, epoch, *_losses):
        logged_epochs.append(epoch)
        if logged_epochs == [1, 2, 3]:
            fail()

    monkeypatch.setattr(training.log, "info", fail_once_at_epoch_three)
    with pytest.raises(RuntimeError):
        train_autoencoder(dataset, SHORT_TRAINING_SETTINGS, str(tmp_path))
    resumed = train_autoencoder(dataset, SHORT_TRAINING_SETTINGS, str(tmp_path))
    assert logged_epochs == [1, 2, 3, 3, 4]
    assert resumed.history == uninterrupted.history
    assert (resumed.model.parameters == uninterrupted.model.parameters).all()


def test_validation_rows_do_not_affect_weight_updates(spark):
    vectors_df = make_random_vectors_df(spark, 200)
    altered_df = training.train_validation_split(vectors_df).selectExpr(
        "account_id", "if(side = 'train', vector, reverse(vector)) AS vector"
    )
    runs = [
        train_autoencoder(TrainingSet(df, "account_id", 4), SHORT_TRAINING_SETTINGS)
        for df in (vectors_df, altered_df)
    ]
    for original, altered in zip(*(run.history for run in runs)):
        assert (
            original.train_loss == altered.train_loss
            and original.validation_loss != altered.validation_loss
        )


@pytest.mark.parametrize("fraction", [0.0, 1.0])
def test_two_accounts_get_separate_splits_regardless_of_fraction(spark, fraction):
    vectors_df = make_df(
        spark, "account_id bigint, vector array<double>", [(1, [0.0]), (2, [3.0])]
    )
    # The baseline predicts the training account's value, so the validation error is 3.
    assert TrainingSet(vectors_df, "account_id", 1, fraction).baseline_loss() == 2.5


def test_training_accepts_single_row_and_rejects_empty_input(spark):
    assert train_autoencoder(
        TrainingSet(make_random_vectors_df(spark, 1), "account_id", 4),
        SHORT_TRAINING_SETTINGS,
    ).history
    with pytest.raises(ValueError, match="no rows"):
        TrainingSet(make_random_vectors_df(spark, 0), "account_id", 4)


def test_fine_tuning_matches_single_node_adam(spark, awkward_dir, tmp_path):
    inputs = np.array(
        run_sql(model_sql.MODEL_INPUTS, awkward_dir)["vector"].to_pylist()
    )
    saved_weights = sorted(read_rows(awkward_dir, "saved_weights"))
    layers = [[np.array(weight), np.array(bias)] for _, weight, bias in saved_weights]
    expected, moments = [], {}
    for step in range(1, 12):
        activations = compute_activations(layers, inputs)
        expected.append(compute_huber_loss(activations[-1] - inputs))
        delta = (activations[-1] - inputs).clip(-1, 1) / inputs.size
        for n in reversed(range(6)):
            delta = delta if n % 3 == 2 else delta * (activations[n + 1] > 0)
            gradients = (delta.T @ activations[n], delta.sum(axis=0))
            delta = delta @ layers[n][0]
            for param_idx, grad in enumerate(gradients):
                grad = grad + 1e-5 * layers[n][param_idx]
                m, v = moments.get((n, param_idx), (0, 0))
                moments[n, param_idx] = m, v = (
                    0.9 * m + 0.1 * grad,
                    0.999 * v + 0.001 * grad**2,
                )
                denom = np.sqrt(v / (1 - 0.999**step)) + 1e-8
                layers[n][param_idx] -= 1e-3 * m / (1 - 0.9**step) / denom

    actual = collect_sorted_rows(
        model.autoencoder_fine_tune(spark, awkward_dir, str(tmp_path))
    )
    assert actual == [
        (step, pytest.approx(loss, rel=1e-9)) for step, loss in enumerate(expected)
    ]
    tuned_weights_df = SnapshotTable(spark, f"{tmp_path}/tuned_weights").load()
    assert compute_reconstruction_loss(tuned_weights_df, inputs) == pytest.approx(
        expected[-1], rel=1e-9
    )


def test_width_search_saves_model_with_lowest_validation_loss(
    spark, small_dir, tmp_path
):
    report = model.embedding_width_search(spark, small_dir, str(tmp_path)).collect()
    x_val = load_profile_matrix(small_dir, "validation")
    x_train = load_profile_matrix(small_dir, "train")
    assert [row.code_width for row in report] == [8, 16, 32]
    for row in report:
        assert (
            row.parameter_count == 16_768 + 257 * x_val.shape[1] + 129 * row.code_width
        )
        assert row.epochs_run == min(row.best_epoch + 5, 100)
        assert row.baseline_loss == pytest.approx(
            compute_huber_loss(x_val - x_train.mean(axis=0))
        )
        assert 0 <= row.validation_loss < row.baseline_loss
    [chosen] = [row for row in report if row.chosen]
    assert chosen.validation_loss == min(row.validation_loss for row in report)
    saved_weights_df = SnapshotTable(spark, f"{tmp_path}/width_search/weights").load()
    assert compute_reconstruction_loss(saved_weights_df, x_val) == pytest.approx(
        chosen.validation_loss
    )


def test_retraining_with_new_seed_retains_most_but_not_all_lookalikes(spark, small_dir):
    account_ids, overlap_counts, _ = zip(
        *collect_sorted_rows(evaluation.retrain_stability(spark, small_dir))
    )
    assert list(account_ids) == sorted(
        {row[1] for row in read_rows(small_dir, "saved_profiles")}
    )
    assert 2.5 < np.mean(overlap_counts) < 5


def test_weights_round_trip_and_are_validated_on_read(spark, small_dir):
    saved_model = SavedArtifacts(spark, small_dir).model
    weights_df = build_weights_table(spark, saved_model)
    assert (read_model(weights_df, 18).parameters == saved_model.parameters).all()
    with pytest.raises(ValueError, match="does not fit an input of width 16"):
        read_model(weights_df, 16)
    with pytest.raises(ValueError, match="each of the layers"):
        read_model(weights_df.filter("layer <> 4"), 18)

"""Checkpoint, broadcast and shuffle footprint of the jobs that search all accounts."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from kinscope.operators import accounts, joins
from kinscope.plans import evaluation
from kinscope.schemas import SOURCE_COLUMNS
from kinscope.sources import workspace
from kinscope.sources.tables import read_sources
from tests.support import get_physical_plan, write_tables


def list_checkpoints(spark):
    workspace.get_shared_folder(spark)
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())


def test_checkpoint_cleanup_preserves_existing_checkpoints(spark):
    existing_df = workspace.checkpointed(spark.range(5))
    checkpoints_before = list_checkpoints(spark)
    assert (
        workspace.run_with_checkpoint_cleanup(
            spark, lambda: workspace.checkpointed(existing_df).count()
        )
        == 5
    )
    assert list_checkpoints(spark) <= checkpoints_before and existing_df.count() == 5


def assert_embeddings_are_not_broadcast(job, spark, data_dir, monkeypatch):
    def raise_with_plan(df):
        raise RuntimeError(get_physical_plan(df))

    monkeypatch.setattr(evaluation, "scratch_table", raise_with_plan)
    with pytest.raises(RuntimeError, match="MapInArrow") as exc_info:
        job(spark, data_dir)
    assert set(re.findall(r"\w+Join", str(exc_info.value))) == {"SortMergeJoin"}


def test_lookalike_overlap_does_not_broadcast_embeddings(spark, small_dir, monkeypatch):
    assert_embeddings_are_not_broadcast(
        evaluation.lookalike_overlap, spark, small_dir, monkeypatch
    )


def test_retrain_stability_does_not_broadcast_embeddings(spark, small_dir, monkeypatch):
    assert_embeddings_are_not_broadcast(
        evaluation.retrain_stability, spark, small_dir, monkeypatch
    )


def get_broadcast_columns(df):
    inputs = re.findall(r"\) BroadcastExchange\nInput.*", get_physical_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize("hot_key_rows", [2, joins.HOT_KEY_ROWS])
def test_account_features_does_not_broadcast_wallets(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    tables = dict.fromkeys(SOURCE_COLUMNS, ()) | {
        "accounts": [(account_id, "1", 0) for account_id in (1, 2, 3)],
        "wallets": [
            (1, 1, "10"),
            (2, 1, "20"),
            (3, 1, "30"),
            (4, 2, "40"),
            (5, None, "50"),
        ],
    }
    features_df = accounts.account_features(
        read_sources(spark, write_tables(tmp_path, tables))
    )
    assert "wallet_amount" not in get_broadcast_columns(features_df)
    balances = sorted(features_df.select("account_id", "wallet_amount").collect())
    assert balances == [(1, 10), (1, 20), (1, 30), (2, 40), (3, 0)]

"""Tests for the look-alike pipeline's persisted stages and the CLI."""

import numpy as np
import pytest

from kinscope import cli
from kinscope.plans import embeddings, profiles
from kinscope.sources.tables import read_table
from tests.support import (
    collect_sorted_rows,
)


def test_feature_stats_require_fit_unless_already_saved(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        profiles.feature_stats_store(spark, small_dir, str(tmp_path), fit=False)
    fitted_stats = collect_sorted_rows(
        profiles.feature_stats_store(spark, small_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            profiles.feature_stats_store(spark, "/no/tables", str(tmp_path), False)
        )
        == fitted_stats
    )


def test_saved_embeddings_are_loaded_without_profiles_or_model(
    spark, small_dir, tmp_path
):
    first_result = collect_sorted_rows(
        embeddings.embedding_store(spark, small_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            embeddings.embedding_store(spark, "/no/tables", str(tmp_path))
        )
        == first_result
    )


def test_cli_passes_options_and_writes_output(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "login_recency",
            small_dir,
            "--as-of",
            "2030-01-01",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    buckets_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .select("since_last_login")
        .dropna()
        .distinct()
    )
    assert collect_sorted_rows(buckets_df) == [(4,)]
    cli.main(["recommend_account", small_dir, "--account-id", "9579", "--k", "2"])
    assert [line[:2] for line in capsys.readouterr().out.splitlines()[3:6]] == [
        "|1",
        "|2",
        "+-",
    ]

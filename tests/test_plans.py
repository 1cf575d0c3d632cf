"""Check the physical plan properties that determine how the jobs scale."""

import re

from kinscope.operators import accounts
from kinscope.operators.cells import limit_duplicate_embeddings
from kinscope.operators.search import ExactSearch
from kinscope.operators.vectors import filter_valid_embeddings
from kinscope.plans import families, features, profiles, steps
from kinscope.sources.saved import UpsertTable
from kinscope.sources.tables import read_sources, read_table
from tests.support import get_physical_plan


def test_account_features_scans_large_tables_once_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(accounts.account_features(read_sources(spark, small_dir)))
    for table in ("subscriptions", "logins", "invitations", "kits", "job_postings"):
        assert plan.count(f"/{table}.parquet") == 1
    # One scan each for root accounts, account families and the company size mode.
    assert plan.count("/accounts.parquet") == 3
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)
    assert not re.search("company_name|description|created_at", plan)


def test_filters_are_pushed_down(spark, small_dir):
    assert "EqualTo(verified,1)" in get_physical_plan(
        features.clean_accounts(spark, small_dir)
    )
    assert "EqualTo(account_id,7)" in get_physical_plan(
        steps.lookup_account(spark, small_dir, 7)
    )


def test_sibling_login_recency_avoids_window_functions(spark, small_dir):
    assert "Window" not in get_physical_plan(
        families.sibling_login_recency(spark, small_dir)
    )


def test_encoding_avoids_shuffles_and_python_udfs(spark, small_dir):
    plan = get_physical_plan(profiles.profile_vectors(spark, small_dir))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    limited_df = limit_duplicate_embeddings(
        read_table(spark, small_dir, "saved_embeddings"), 5
    )
    first_profiles_df = accounts.first_profiles(
        read_table(spark, small_dir, "saved_profiles")
    )
    for df in (limited_df, first_profiles_df):
        assert re.search(r"row_number\(\), \d, Partial", get_physical_plan(df))


def test_small_upsert_does_not_shuffle_stored_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100_000))
    table.upsert(spark.range(3))
    stored_side_plan = get_physical_plan(table.load()).split("Scan parquet")[0]
    assert "BroadcastHashJoin LeftAnti" in stored_side_plan
    assert not re.search("Exchange|Sort|Window", stored_side_plan)


def test_input_partitions_are_not_coalesced(spark, small_dir):
    assert "Coalesce" not in get_physical_plan(
        profiles.feature_quantiles_approx(spark, small_dir)
    )
    embeddings_df = filter_valid_embeddings(
        read_table(spark, small_dir, "saved_embeddings")
    )
    num_partitions = spark.sparkContext.defaultParallelism + 3
    assert (
        ExactSearch(embeddings_df)
        .lookalikes(embeddings_df.repartition(num_partitions))
        .rdd.getNumPartitions()
        == num_partitions
    )

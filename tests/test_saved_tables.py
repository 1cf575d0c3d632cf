"""Check that writes to saved tables are atomic and idempotent, and never delete existing files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from kinscope.sources.files import find_files, read_bytes, write_bytes
from kinscope.sources.saved import (
    AppendOnlyTable,
    DatePartitionedTable,
    UpsertTable,
    SnapshotTable,
)
from kinscope.sources.workspace import scratch_table, get_shared_folder
from tests.support import fail, make_df, collect_sorted_rows

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.load()
    table.save(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.save(
            spark.range(50).selectExpr("if(id < 49, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_rows(
        SnapshotTable(spark, str(tmp_path)).load_or_build(fail)
    ) == [(0,), (1,)]


def test_refresh_preserves_old_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = SnapshotTable(spark, str(tmp_path))
    old_df = table.save(spark.range(1))
    old_version = table.stamp()
    new_df = table.load_or_build(lambda: spark.range(5, 6), refresh=True)
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(0,)],
        [(5,)],
    )
    assert table.superseded() == [f"{tmp_path}/{old_version}"]
    assert (tmp_path / "notes.txt").exists()


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table, expected = UpsertTable(spark, str(tmp_path), ["key"], compact_every=3), {}
    for step in range(7):
        updates, deleted_key = {step: step, step // 2: -step}, (
            step - 2 if step % 2 else None
        )
        deleted_key = None if deleted_key in updates else deleted_key
        deleted_df = (
            None
            if deleted_key is None
            else make_df(spark, "key bigint", [(deleted_key,)])
        )
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, updates.items()), deleted=deleted_df
        )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key != deleted_key
        }
        assert dict(collect_sorted_rows(table.load())) == expected
    assert [version.whole for version in table.versions()] == [
        True,
        False,
        False,
    ] * 2 + [True]


def test_full_compaction_is_deferred_until_enough_changes_accumulate(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=3)
    table.upsert(spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    for step in range(5):
        updates_df = make_df(
            spark, KEY_VALUE_SCHEMA, {0: step, 10 + step: step}.items()
        )
        table.upsert(
            updates_df,
            f"step{step}",
            deleted=make_df(spark, "key bigint", [(12 + step,)]),
        )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(0, -1)]), "step0")
    kinds = [version.kind for version in table.versions()]
    assert kinds == ["whole", "part", "part", "merged", "part", "merged"]
    assert table.rows_of(table.versions()[-1:]).count() == 8
    assert table.superseded() == [
        f"{tmp_path}/{version.name}" for version in table.versions()[1:5]
    ]
    changed_keys_filter = "key = 0 OR key BETWEEN 10 AND 16"
    expected = [(0, 4), (10, 0), (11, 1), (12, 2), (13, 3), (14, 4)]
    assert collect_sorted_rows(table.load().filter(changed_keys_filter)) == expected
    assert (
        collect_sorted_rows(table.load(4).filter("key BETWEEN 10 AND 14"))
        == expected[1:4]
    )
    assert collect_sorted_rows(table.keys_written_since(5)) == [(0,), (14,), (16,)]

    table.upsert(
        spark.range(40_000, 60_000).selectExpr("id AS key", "xxhash64(-id) AS value")
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, []))
    assert table.versions()[-1].whole and table.load().count() == 59_998
    assert collect_sorted_rows(table.load().filter(changed_keys_filter)) == expected


def test_labelled_writes_are_idempotent(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path / "keyed"), ["key"])
    append_table = AppendOnlyTable(spark, str(tmp_path / "appended"))
    for label, value in (("a", 1), ("b", 2), ("a", 3)):
        upsert_table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]), label)
        append_table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]), label)
    assert (
        collect_sorted_rows(upsert_table.load()),
        collect_sorted_rows(append_table.load()),
    ) == ([(1, 2)], [(1, 1), (1, 2)])
    with pytest.raises(ValueError, match="label"):
        append_table.append(spark.range(1), "../elsewhere")


def test_late_arriving_row_does_not_overwrite_newer_row(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], newest_by="value")
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, 9), (2, 1)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, 3), (2, 4)]))
    assert collect_sorted_rows(table.load()) == [(1, 9), (2, 4)]


def test_replace_dates_supersedes_only_matching_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "day")
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    table.replace_dates(make_df(spark, "day date, value int", zip(days, [1, 1])))
    folders_before = table.date_folders()
    table.replace_dates(make_df(spark, "day date, value int", [(days[1], 2)]))
    assert table.date_folders()[0] == folders_before[0] and table.superseded() == [
        folders_before[1]
    ]
    assert collect_sorted_rows(
        DatePartitionedTable(spark, str(tmp_path), "day").load()
    ) == list(zip(days, [1, 2]))


def test_write_bytes_does_not_overwrite_existing_file(spark, tmp_path):
    folder = str(tmp_path / "odd [name]")
    write_bytes(spark, f"{folder}/a.bin", bytes(range(256)))
    with pytest.raises(FileExistsError):
        write_bytes(spark, f"{folder}/a.bin", b"other")
    [path] = find_files(spark, folder, "*.bin")
    assert read_bytes(spark, path) == bytes(range(256))


def test_scratch_tables_are_written_to_shared_folder(spark):
    scratch_df, row_count = scratch_table(spark.range(5))
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert row_count == 5 and all(
        file.startswith(shared_uri) for file in scratch_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

import gzip
import random

import pyarrow as pa
import pytest

from kinscope.llm.file_streams import file_streams, read_raw_lines


@pytest.fixture
def small_tasks(spark):
    """Lower the limits so that files exceed the maximum partition size and span many Arrow batches."""
    settings = {
        "spark.sql.files.maxPartitionBytes": 50_000,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_streams_files_losslessly_in_chunks(spark, tmp_path, small_tasks):
    random_bytes = random.Random(1).randbytes(200_000)
    contents = [
        random_bytes,
        gzip.compress(random_bytes),
        b"\n",
        b"\n\n",
        b"a\r",
        b"a\r\nb\n",
        b"\xff\0",
        b"\n",
    ]
    for index, content in enumerate(contents):
        for extension in (".gz", ".raw"):
            (tmp_path / f"{index}{extension}").write_bytes(content)
    (tmp_path / "empty.gz").touch()
    (tmp_path / "other.txt").write_text("not asked for")

    def reassemble_files(batches):
        for chunks in map(list, file_streams(batches)):
            yield pa.record_batch(
                {"whole": [b"".join(chunks)], "most": [max(map(len, chunks))]}
            )

    lines_df = read_raw_lines(spark, str(tmp_path), (".gz", ".raw"))
    actual = lines_df.mapInArrow(
        reassemble_files, "whole binary, most bigint"
    ).collect()
    assert sorted(bytes(row.whole) for row in actual) == sorted(2 * contents)
    assert max(row.most for row in actual) < 10_000

"""Tests for table storage, readers and the scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.helpers import settings, to_sorted_tuples
from tillhouse.sources.readers import read_source, create_local_dataframe
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import Partitioning, Table, partition_by_bucket

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
DAY_PARTITIONING = Partitioning("stored_day", "day")


def days(spark, *rows):
    return create_local_dataframe(spark, rows, "day date, value int")


def test_replace_overwrites_data_schema_and_partitioning_without_stale_files(
    spark, tmp_path
):
    Table(spark, tmp_path, "table", DAY_PARTITIONING).replace(days(spark, (MONDAY, 1)))
    table = Table(spark, tmp_path, "table").replace(
        spark.range(2).selectExpr("string(id * 2) AS doubled")
    )
    assert (
        to_sorted_tuples(read_source(spark, f"{tmp_path}/table"))
        == to_sorted_tuples(table.read())
        == [("0",), ("2",)]
    )
    assert len(list(tmp_path.rglob("part-*"))) == len(table.read().inputFiles())


def test_replace_rejects_non_table_paths(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/keep.txt").write_text("someone else's file")
    for name in ("", "..", "table/..", "notes"):
        with pytest.raises(ValueError):
            Table(spark, tmp_path, name).replace(spark.range(1))
    assert [path.name for path in tmp_path.rglob("*")] == ["notes", "keep.txt"]


def test_failed_partition_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, "table", DAY_PARTITIONING).replace(
        days(spark, (MONDAY, 1), (TUESDAY, 2))
    )
    with pytest.raises(PySparkException):
        table.replace_partitions(
            table.read().selectExpr(
                "day", "if(value = 2, raise_error('no'), 9) AS value"
            )
        )
    assert to_sorted_tuples(Table(spark, tmp_path, "table").read()) == [
        (MONDAY, 1),
        (TUESDAY, 2),
    ]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "odd [name]", "table", DAY_PARTITIONING).replace(
        days(spark, (MONDAY, 1), (None, 2))
    )
    table.append(days(spark, (MONDAY, 3), (TUESDAY, 4))).replace_partitions(
        days(spark, (MONDAY, 5))
    )
    assert to_sorted_tuples(table.read()) == [(None, 2), (MONDAY, 5), (TUESDAY, 4)]
    assert to_sorted_tuples(
        table.read(DAY_PARTITIONING.touched_by(days(spark, (None, 0), (TUESDAY, 0))))
    ) == [(None, 2), (TUESDAY, 4)]
    assert to_sorted_tuples(table.read([])) == []
    assert to_sorted_tuples(
        table.replace_partitions(days(spark), [str(MONDAY)]).read()
    ) == [(None, 2), (TUESDAY, 4)]
    with pytest.raises(ValueError, match="partitioned by stored_day"):
        Table(
            spark, tmp_path / "odd [name]", "table", partition_by_bucket("day")
        ).append(days(spark))


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    Table(spark, tmp_path, "table", DAY_PARTITIONING).replace(days(spark))
    assert Table(spark, tmp_path, "table").read().dtypes == days(spark).dtypes
    assert spark.read.parquet(f"{tmp_path}/table").collect() == []


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_non_parquet_formats_round_trip(spark, tmp_path, file_format):
    df = spark.range(3).selectExpr(
        "id", "CAST(id / 4 AS decimal(18,2)) AS amount", "'a,\"b\"' AS text"
    )
    assert to_sorted_tuples(
        Table(spark, tmp_path, "table", file_format=file_format).replace(df).read()
    ) == to_sorted_tuples(df)
    assert to_sorted_tuples(
        read_source(
            spark, f"{tmp_path}/table", file_format=file_format, schema=df.schema
        )
    ) == to_sorted_tuples(df)


def test_register_updates_external_table_but_rejects_managed_table(spark, tmp_path):
    Table(spark, tmp_path, "table").replace(spark.range(2)).register("registered")
    table = (
        Table(spark, tmp_path, "table", DAY_PARTITIONING)
        .replace(days(spark, (MONDAY, 1)))
        .append(days(spark, (MONDAY, 2)))
    )
    table.register("registered")
    assert to_sorted_tuples(read_source(spark, "registered")) == [
        (MONDAY, 1, MONDAY),
        (MONDAY, 2, MONDAY),
    ]
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        table.register("managed")


def test_upsert_inserts_and_updates_by_key(spark, tmp_path):
    expected = {}
    for batch in ({"a": 1, None: 2}, {"a": 3, "b": 4}, {}, {None: 5}):
        changes_df = create_local_dataframe(
            spark, list(batch.items()), "key string, value int"
        )
        table = Table(
            spark, tmp_path, "table", partition_by_bucket("key", buckets=2)
        ).upsert(changes_df, ["key"])
        expected |= batch
        assert to_sorted_tuples(table.read()) == to_sorted_tuples(expected.items())


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_settings), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path) for file in files
    )


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert Path(
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
    ).is_relative_to(tmp_path)


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))

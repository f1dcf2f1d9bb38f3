"""File-based output tables: plain directories written by Spark's built-in writers and readable by any engine.

Each table is a named subdirectory of a job's output directory, so a job never overwrites the output directory itself.
Concurrent writes to the same table are not supported.
"""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.columns import named, quoted
from tillhouse.functions.times import utc_period_start
from tillhouse.sources.folders import list_visible_names
from tillhouse.sources.readers import literal_path
from tillhouse.sources.scratch import materialize

DEFAULT_GRAIN = "month"
DEFAULT_BUCKETS = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitioning(NamedTuple):
    """A derived partition column. Its name identifies the partitioning scheme, so layouts cannot be confused.

    If ``has_few_values`` is set (low cardinality), each task writes one file per partition. Otherwise rows are
    shuffled by the partition column before writing.
    """

    column: str
    expression: str
    has_few_values: bool = False

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.select("*", *named(**{self.column: self.expression}))

    def touched_by(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``, formatted as in directory names.

        The result is small: at most one value per period or bucket.
        """
        partition_values = df.selectExpr(
            f"coalesce(string({self.expression}), '{_NULL_PARTITION}')"
        ).distinct()
        return {row[0] for row in partition_values.collect()}


def partition_by_period(time_column: str, grain: str = DEFAULT_GRAIN) -> Partitioning:
    """Partition by the UTC day, week or month of a timestamp column."""
    return Partitioning(
        grain,
        utc_period_start(time_column, grain),
        has_few_values=grain not in ("day", "week"),
    )


def partition_by_bucket(*keys: str, buckets: int = DEFAULT_BUCKETS) -> Partitioning:
    """Hash-partition by the key columns into a fixed number of buckets."""
    return Partitioning(
        f"bucket_of_{buckets}", f"pmod(xxhash64({', '.join(keys)}), {buckets})"
    )


class Table:
    """A table stored at ``<base_dir>/<name>``. Reads don't require ``partitioning`` and drop the partition column."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ):
        if not re.fullmatch(r"\w+(/\w+)*", name):
            raise ValueError(f"{name!r} does not name a subfolder")
        self.spark = spark
        self.path = f"{str(base_dir).rstrip('/')}/{name}"
        self.partitioning = partitioning
        self.file_format = file_format
        self._written_schema: StructType | None = None

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it has no rows."""
        return bool(list_visible_names(self.spark, self.path))

    @property
    def stored_partition_column(self) -> str | None:
        """The partition column inferred from the directory names, or None if the table is unpartitioned."""
        return _infer_partition_column(list_visible_names(self.spark, self.path))

    def partitions(self) -> set[str]:
        """Return the existing partition values."""
        return {
            name.partition("=")[2]
            for name in list_visible_names(self.spark, self.path)
            if "=" in name
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others."""
        entries = list_visible_names(self.spark, self.path)
        if partitions is None:
            return self._load([self.path]).drop(_infer_partition_column(entries) or "")
        selected_dirs = [
            name for name in entries if name.partition("=")[2] in partitions
        ]
        df = self._load(
            [f"{self.path}/{name}" for name in selected_dirs or entries[:1]],
            basePath=self.path,
        )
        return (df if selected_dirs else df.limit(0)).drop(
            _infer_partition_column(entries) or ""
        )

    def read_evolved(self) -> DataFrame:
        """Read the table with schema merging, filling missing columns with null. This opens every file."""
        df = self.spark.read.load(
            literal_path(self.path), self.file_format, mergeSchema=True
        )
        return df.drop(self.stored_partition_column or "")

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the table's data, schema and partitioning.

        ``df`` must not read from this table, because the existing files are deleted before the write.
        """
        if unexpected_entries := [
            name
            for name in list_visible_names(self.spark, self.path)
            if not re.match(r"part-|\w+=", name)
        ]:
            raise ValueError(
                f"{self.path} holds {unexpected_entries[0]}, which is no part of a table"
            )
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )
        return self._made_readable(df)

    def append(self, df: DataFrame) -> "Table":
        """Append rows, creating the table if it does not exist."""
        self._check_layout()
        self._writer(df).save(self.path, mode="append")
        return self._made_readable(df)

    def replace_partitions(
        self, df: DataFrame, even_if_empty: Collection[str] = ()
    ) -> "Table":
        """Overwrite only the partitions present in ``df`` or listed in ``even_if_empty``.

        Dynamic partition overwrite commits only after all rows are written, so ``df`` may read from this table and a
        failed write leaves the table unchanged.
        """
        self._check_layout()
        if partitions_to_clear := self.partitions() & set(even_if_empty):
            df = materialize(df)
            partitions_to_clear -= self.partitioning.touched_by(df)
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        for partition in partitions_to_clear:
            self._write_empty(df, partition)
        return self._made_readable(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> "Table":
        """Idempotently insert or replace rows by ``keys``, which must determine each row's partition."""
        if not self.exists:
            return self.replace_partitions(df)
        df = materialize(df)
        if affected_partitions := self.partitioning.touched_by(df):
            existing_df = self.read(affected_partitions)
            unchanged_df = existing_df.join(
                df, [existing_df[key].eqNullSafe(df[key]) for key in keys], "left_anti"
            )
            self.replace_partitions(unchanged_df.unionByName(df))
        return self

    def register(self, name: str) -> None:
        """Register the directory as an external catalog table. Call again after its schema or partitions change."""
        catalog = self.spark.catalog
        partition_column = self.stored_partition_column
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not an external table, so dropping it could delete data"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
        schema_ddl = (self._written_schema or self._load([self.path]).schema).toDDL()
        storage_clause = f"USING {self.file_format} {f'PARTITIONED BY (`{partition_column}`)' if partition_column else ''}"
        table_ddl = f"({schema_ddl}) {storage_clause} LOCATION {quoted(self.path)}"
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) {table_ddl}", args={"name": name}
        )
        if partition_column:
            catalog.recoverPartitions(name)

    def _load(self, paths: list[str], **options: str) -> DataFrame:
        return self.spark.read.load(
            list(map(literal_path, paths)),
            self.file_format,
            self._written_schema,
            **options,
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = [self.partitioning.column] if self.partitioning else []
        if self.partitioning:
            df = self.partitioning.add_to(df)
            # Unlike repartition, the rebalance hint splits a skewed partition across multiple tasks.
            df = (
                df
                if self.partitioning.has_few_values
                else df.hint("rebalance", *partition_columns)
            )
        self._written_schema = df.schema.toNullable()
        return df.write.format(self.file_format).partitionBy(partition_columns)

    def _check_layout(self) -> None:
        entries = list_visible_names(self.spark, self.path)
        expected_column = self.partitioning and self.partitioning.column
        if entries and _infer_partition_column(entries) != expected_column:
            raise ValueError(
                f"{self.path} is partitioned by {_infer_partition_column(entries)}, not by {expected_column}"
            )

    def _made_readable(self, df: DataFrame) -> "Table":
        """Write an empty partition if needed, since an empty partitioned write leaves no file to infer a schema from."""
        if self.partitioning and not self.exists:
            self._write_empty(df, _NULL_PARTITION)
        return self

    def _write_empty(self, df: DataFrame, partition: str) -> None:
        df.limit(0).write.save(
            f"{self.path}/{self.partitioning.column}={partition}",
            self.file_format,
            "overwrite",
        )


def _infer_partition_column(entries: list[str]) -> str | None:
    return next((name.partition("=")[0] for name in entries if "=" in name), None)

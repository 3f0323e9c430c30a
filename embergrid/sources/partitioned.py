"""Partitioned Parquet tables with partition-level overwrite, merge and upsert."""

import logging
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from embergrid.functions.clock import DATE_PARTS
from embergrid.scaling.joins import broadcast_if_small, null_safe_join
from embergrid.scaling.workspace import materialise, empty_dataframe
from embergrid.sources import files

log = logging.getLogger(__name__)

DATE_PARTITION_SCHEMA = "year int, month int, day int"

# The folder name that Spark gives a null partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING = "_staging"


def _pending_staging_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the staging folders of rewrites that were fully staged but not fully applied."""
    staging_paths = (
        f"{path}/{_STAGING}/{name}"
        for name in files.children(spark, f"{path}/{_STAGING}")
    )
    return [
        staging_path
        for staging_path in staging_paths
        if files.exists(spark, f"{staging_path}/_READY")
        and not files.exists(spark, f"{staging_path}/_APPLIED")
    ]


def _filter_matching_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``existing`` rows whose key appears in ``incoming``, which must have unique keys.

    Files outside the incoming range of the first key column are skipped. The incoming keys are
    broadcast when small enough, to avoid shuffling the existing rows.
    """
    leading_key = F.col(key[0])
    min_key, max_key = (
        incoming.agg(agg_fn(leading_key)).scalar() for agg_fn in (F.min, F.max)
    )
    candidates = existing.filter(
        leading_key.between(min_key, max_key) | leading_key.isNull()
    )
    return null_safe_join(
        candidates, broadcast_if_small(incoming.select(*key)), key, "left_semi"
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table at ``path``, partitioned by dates, integers or simple strings.

    A partition is identified by its folder, such as ``year=2025/month=1/day=3``. Only partition
    names are collected to the driver, and their number is bounded by the date range. Disable
    ``rebalance`` when rows already arrive roughly in date order, to write them without a shuffle.

    Partition folders are never deleted. With ``shrinks`` enabled, a partition that loses its last row
    holds a placeholder row of nulls, which :meth:`read` filters out by its null first column.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = DATE_PARTS
    rebalance: bool = True
    shrinks: bool = False
    file_options: Mapping[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        partition_schema: str = DATE_PARTITION_SCHEMA,
    ) -> "PartitionedTable":
        """Open an existing table, inferring the non-partition columns from its files."""
        partition_cols = StructType.fromDDL(partition_schema).names
        folders = [
            f"{path}/{name}"
            for name in files.children(spark, path)
            if name.startswith(f"{partition_cols[0]}=")
        ]
        if not (source_paths := folders + _pending_staging_folders(spark, path)):
            raise FileNotFoundError(
                f"there is no table partitioned by {partition_cols[0]} in {path}"
            )
        df = spark.read.parquet(
            *source_paths, mergeSchema=True, recursiveFileLookup=True
        )
        table = cls(
            spark,
            path,
            f"{df.drop(*partition_cols).schema.toDDL()}, {partition_schema}",
            partition_cols,
        )
        # Rewriting with only a subset of the partition columns would lose the values of the others.
        if spark.read.schema(table.schema).parquet(path).columns != table.columns:
            raise ValueError(
                f"the table in {path} is not partitioned by {', '.join(partition_cols)}"
            )
        return table

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def is_empty(self) -> bool:
        """Return True if no partition has been written yet."""
        prefix = f"{self.partition_by[0]}="
        return not any(
            name.startswith(prefix) for name in files.children(self.spark, self.path)
        )

    def partition_name(self) -> Column:
        """Return an expression for the name of each row's partition."""
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(HIVE_DEFAULT_PARTITION)),
            )
            for name in self.partition_by
        )
        return F.concat_ws("/", *path_segments)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition names of the rows in ``df``."""
        partition_values = df.select(*self.partition_by).distinct()
        return sorted(
            name for (name,) in partition_values.select(self.partition_name()).collect()
        )

    def stored(self, partitions: Sequence[str]) -> list[str]:
        """Return the subset of ``partitions`` that exist in storage."""
        return [
            name
            for name in partitions
            if files.exists(self.spark, f"{self.path}/{name}")
        ]

    def stored_since(self, start_date: date) -> list[str]:
        """List the partitions on or after ``start_date``, plus the null partition if present.

        The table must be partitioned by a single date column.
        """
        prefix = f"{self.partition_by[0]}="
        names = (
            name
            for name in files.children(self.spark, self.path)
            if name.startswith(prefix)
        )
        return [name for name in names if name >= f"{prefix}{start_date}"]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing the other folders."""
        if not (paths := self._folders(partitions)):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return self.real_rows(reader.parquet(*paths))

    def real_rows(self, raw_df: DataFrame) -> DataFrame:
        """Select the schema's columns and filter out the placeholder rows of empty partitions."""
        df = raw_df.select(*self.columns)
        return df.filter(F.isnotnull(self.columns[0])) if self.shrinks else df

    def read_files(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """List each data file's ``path``, ``length`` and partition columns, for all or the given partitions."""
        fields = StructType.fromDDL(self.schema)
        partition_schema = ", ".join(
            f"{name} {fields[name].dataType.simpleString()}"
            for name in self.partition_by
        )
        schema = f"{files.LISTING_SCHEMA}, {partition_schema}"
        if not (paths := self._folders(partitions)):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.load(paths, "binaryFile", schema, basePath=self.path)

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows, if enabled, so small partitions get one file and large ones many writers."""
        df = df.select(*self.columns)
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    def append(self, df: DataFrame) -> None:
        """Append rows to the table. No file is written if ``df`` is empty."""
        self.recover()
        self._write(self.balanced(df), "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self.recover()
        self._write(self.balanced(df), "overwrite")

    def rewrite(
        self, df: DataFrame, layout_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Overwrite partitions like :meth:`replace_partitions`, with rows derived from the table itself.

        The rows are staged first, so that :meth:`recover` can complete a rewrite interrupted while
        folders are being swapped. ``layout_fn`` controls how rows are distributed across files.
        """
        staging_folder = files.ManagedFolder(self.spark, f"{self.path}/{_STAGING}")
        df.select(*self.columns).write.parquet(staging_folder.path)
        files.write_text_atomic(self.spark, f"{staging_folder.path}/_READY")
        self._apply(staging_folder.path, layout_fn or self.balanced)
        staging_folder.remove()

    def shrink(self, partitions: Sequence[str], df: DataFrame) -> None:
        """:meth:`rewrite` existing ``partitions`` with ``df``, adding a placeholder to any left empty."""
        if not self.shrinks:
            raise ValueError(f"the table in {self.path} is not declared to shrink")
        df = materialise(df)
        emptied = self.read(sorted(set(partitions) - set(self.partitions_of(df))))
        self.rewrite(
            df.unionByName(
                emptied.select(*self.partition_by).distinct(), allowMissingColumns=True
            )
        )

    def recover(self) -> None:
        """Complete any interrupted :meth:`rewrite`. Call this before deriving rows for a new rewrite."""
        for staging_path in _pending_staging_folders(self.spark, self.path):
            self._apply(staging_path, self.balanced)
            log.warning(
                "finished an interrupted rewrite; %s is no longer needed", staging_path
            )

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing rows, df)``."""
        self.recover()
        if self.is_empty():
            self.append(merge_fn(self.read(), df))
            return
        df = materialise(df)
        if affected_partitions := self.partitions_of(df):
            self.rewrite(merge_fn(self.read(affected_partitions), df))

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same partition and ``key``.

        Only partitions with a matching key are rewritten; the others are appended to.
        """
        self.revise(df.withColumn("withdrawn", F.lit(False)), key)

    def revise(self, changes: DataFrame, key: Sequence[str]) -> None:
        """Apply ``changes`` like :meth:`upsert`, treating rows flagged ``withdrawn`` as deletes."""
        self.recover()
        if self.is_empty():
            self.append(changes.filter("NOT withdrawn"))
            return
        changes = materialise(changes.select(*self.columns, "withdrawn"))
        upserts = changes.filter("NOT withdrawn").drop("withdrawn")
        if not (affected_partitions := self.partitions_of(changes)):
            return
        matched_partitions = self.partitions_of(
            _filter_matching_keys(self.read(affected_partitions), changes, key)
        )
        in_matched_partition = self.partition_name().isin(matched_partitions)
        if matched_partitions:
            unchanged = null_safe_join(
                self.read(matched_partitions), changes.select(*key), key, "left_anti"
            )
            merged = unchanged.unionByName(upserts.filter(in_matched_partition))
            if self.shrinks:
                self.shrink(matched_partitions, merged)
            else:
                self.rewrite(merged)
        if matched_partitions != affected_partitions:
            self.append(upserts.filter(~in_matched_partition))

    def insert_missing(
        self, df: DataFrame, key: Sequence[str], any_partition: bool = False
    ) -> None:
        """Append the rows whose ``key`` does not exist yet.

        Only the target partitions are checked, unless ``any_partition`` is set.
        """
        self.recover()
        if not self.is_empty():
            df = materialise(df.select(*self.columns))
            existing = self.read(None if any_partition else self.partitions_of(df))
            df = null_safe_join(
                df,
                _filter_matching_keys(existing, df, key).select(*key),
                key,
                "left_anti",
            )
        self.append(df)

    def _folders(self, partitions: Sequence[str] | None) -> list[str]:
        if partitions is None:
            return [] if self.is_empty() else [self.path]
        return [f"{self.path}/{name}" for name in self.stored(partitions)]

    def _apply(
        self, staging_path: str, layout_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._write(
            layout_fn(self.spark.read.schema(self.schema).parquet(staging_path)),
            "overwrite",
        )
        files.write_text_atomic(self.spark, f"{staging_path}/_APPLIED")

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode).options(
            partitionOverwriteMode="dynamic", **self.file_options
        )
        # With the default attempt ID, Hadoop would also commit leftover output from a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)

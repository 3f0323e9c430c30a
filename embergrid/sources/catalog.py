"""External catalog tables over partitioned directories, so that SQL users can query them by name."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.scaling.joins import null_safe_join
from embergrid.scaling.workspace import materialise
from embergrid.sources import files
from embergrid.sources.partitioned import HIVE_DEFAULT_PARTITION, PartitionedTable


def _partition_spec(partition: str) -> str:
    return f"PARTITION ({partition.replace('/', ', ').replace(HIVE_DEFAULT_PARTITION, 'null')})"


@dataclass(frozen=True)
class CatalogTable:
    """An external table ``name`` backed by the files of ``stored``, with integer partition columns."""

    name: str
    stored: PartitionedTable

    @classmethod
    def declare(
        cls, table: PartitionedTable, name: str | None = None
    ) -> "CatalogTable":
        """Create the external table if it does not exist. The default name is derived from its path."""
        files.create_folder(table.spark, table.path)
        location = files.qualify_path(table.spark, table.path)
        digest = hashlib.sha256(location.encode()).hexdigest()[:16]
        name = name or f"embergrid_{digest}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        table.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet "
            f"PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION '{escaped_location}'"
        )
        metadata = json.loads(
            table.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        if files.qualify_path(table.spark, metadata["location"]) != location:
            raise ValueError(
                f"table {name} already stands for {metadata['location']}, not for {location}"
            )
        return cls(name, table)

    def scan(self) -> DataFrame:
        """Refresh the table and read all partitions registered in the catalog."""
        self.stored.spark.catalog.refreshTable(self.name)
        return self.stored.real_rows(self.stored.spark.table(self.name))

    def recover_partitions(self) -> None:
        """Register all partition directories missing from the catalog. No data is rewritten."""
        if not self.stored.is_empty():
            self.stored.spark.catalog.recoverPartitions(self.name)

    def add_partitions(self, partitions: Sequence[str]) -> None:
        """Register existing partitions without listing the rest of the table."""
        if partitions:
            specs = " ".join(map(_partition_spec, partitions))
            self.stored.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def drop_partitions(self, partitions: Sequence[str]) -> None:
        """Drop partitions from the catalog. The table is external, so their files are not deleted."""
        if partitions:
            specs = ", ".join(map(_partition_spec, partitions))
            self.stored.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def recovery_report(self) -> DataFrame:
        """Recover partitions and return each one's catalog-visible row count before and after."""
        keys = self.stored.partition_by

        def count_rows(alias: str) -> DataFrame:
            return materialise(
                self.scan().groupBy(*keys).agg(F.count("*").alias(alias))
            )

        before_df = count_rows("rows_before")
        self.recover_partitions()
        return null_safe_join(count_rows("rows_after"), before_df, keys, "left").select(
            *keys,
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            "rows_after",
        )

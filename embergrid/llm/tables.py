"""Loaders for the text tables used by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.sources.tables import repartition_single_file


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with :func:`load`, repartitioning a single file so that all cores are used.

    Intended for work that costs far more per row than the shuffle.
    """
    return repartition_single_file(
        load(spark, data_dir, table), f"{data_dir}/{table}.parquet"
    )

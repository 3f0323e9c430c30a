"""Shared storage for checkpoints and intermediate data that survives executor loss."""

import posixpath
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="embergrid-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate lineage with a checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialise` and collect numeric or boolean ``aggregates`` in the same pass.

    This avoids ``Observation``: in Spark 4.1, using one makes the session unserialisable, which
    breaks MLlib classifiers for the rest of the application.
    """
    name = uuid.uuid4().hex
    observed_df = rows.observe(
        name, *(column.alias(key) for key, column in aggregates.items())
    )
    checkpointed_df = materialise(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply(name)
    return checkpointed_df, {key: metrics.get(i) for i, key in enumerate(aggregates)}


def write_and_reload(rows: DataFrame, prefix: str, **file_options: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new path in the checkpoint directory and read them back.

    Unlike a checkpoint, this also resets Spark's size estimate, which iterative self-joins would
    square on every iteration until query planning stalls.
    """
    return write_and_reload_at(
        rows, new_temp_path(rows.sparkSession, prefix), **file_options
    )


def write_and_reload_at(rows: DataFrame, folder: str, **file_options: str) -> DataFrame:
    """Like :func:`write_and_reload`, but write to ``folder``, which must not exist yet."""
    rows.write.options(**file_options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    columns = (
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns).filter(F.lit(False))

"""Parallelism tuning that keeps task size bounded as the input grows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from embergrid.session import settings

ROWS_IN_MEMORY = 750_000

_PARALLELISM_CONF_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
)
# Approximate compressed size of ROWS_IN_MEMORY rows with the narrowest schema.
_ADVISORY_SIZE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


@contextmanager
def tasks_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily raise parallelism so that each task can sort its share of ``n_rows`` in memory.

    Spark sizes tasks by compressed bytes. Narrow rows are over ten times larger in memory, so a task
    gets millions of them and spills. No settings change if the default parallelism is sufficient.
    """
    n_tasks, overrides = n_rows // ROWS_IN_MEMORY, {}
    if n_tasks > spark.sparkContext.defaultParallelism:
        counts = {
            key: str(max(n_tasks, int(spark.conf.get(key) or 0)))
            for key in _PARALLELISM_CONF_KEYS
        }
        overrides = counts | _ADVISORY_SIZE_CONF
    with settings(spark, overrides):
        yield

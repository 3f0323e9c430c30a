"""Test helpers for building small tables, running SQL statements over them and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embergrid.plans.registry import all_queries
from embergrid.plans.statements import load_statement
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.tables import SCHEMAS

NOON = datetime(2025, 1, 3, 12)


def reading(minutes=0.0, at=(45.61, -78.02), t=65.0, h=40.0, w=25.0) -> tuple:
    """Build a ``readings`` row with an event time ``minutes`` after :data:`NOON`."""
    return ((NOON + timedelta(minutes=minutes)).isoformat(), *at, t, h, w)


def payload(row: tuple, **extra_fields) -> str:
    """Serialize a ``readings`` row and any extra fields to JSON."""
    keys = (
        "timestamp",
        "latitude",
        "longitude",
        "temperature",
        "humidity",
        "windSpeed",
    )
    return json.dumps({**dict(zip(keys, row)), **extra_fields})


def record(record_id: int, minutes: float, row: tuple) -> tuple:
    """Build a ``stream_records`` row with an arrival time ``minutes`` after :data:`NOON`."""
    return (record_id, NOON + timedelta(minutes=minutes), "1", payload(row))


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema or input table name. Naive timestamps are UTC."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_file(path: Path, rows: Iterable[tuple], table_name: str) -> None:
    """Write rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all six input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_file(
            folder / f"{table_name}.parquet", tables.get(table_name, []), table_name
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with naive UTC timestamps regardless of the system time zone."""
    columns = []
    for column in df.toArrow().columns:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        columns.append(column.to_pylist())
    return list(zip(*columns))


def data_files(folder: Path | str) -> set[Path]:
    """Return the relative paths of a table's Parquet files, excluding hidden paths that readers skip."""
    relative_paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*.parquet")
    )
    return {
        path
        for path in relative_paths
        if not any(part[0] in "._" for part in path.parts)
    }


def track_file_reads(monkeypatch) -> set[Path]:
    """Patch ``PartitionedTable.read`` to record the input files of every read in the returned set."""
    original_read = PartitionedTable.read
    input_files = set()

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        input_files.update(map(Path, df.inputFiles()))
        return df

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    return input_files


def _executor_counter(spark: SparkSession, name: str) -> int:
    context = spark.sparkContext._jsc.sc()
    source = context.env().metricsSystem().getSourcesByName("executor").head()
    return source.metricRegistry().counter(name).getCount()


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by a local session."""
    return _executor_counter(spark, "shuffleBytesWritten")


def rows_read(spark: SparkSession) -> int:
    """Return the cumulative number of rows read from files by a local session."""
    return _executor_counter(spark, "recordsRead")


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_statement(
    spark: SparkSession, query_name: str, data_dir: str
) -> list[tuple]:
    """Assert that a query's columns and rows match its reference SQL, and return the expected rows."""
    columns, expected = run_sql(load_statement(query_name), data_dir)
    result_df = all_queries()[query_name](spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    return expected


def _sort_key(row: tuple) -> tuple:
    exact = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded = [f"{value + 0.0:.11e}" for value in row if isinstance(value, float)]
    return exact, rounded, [value is None for value in row]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, in any order, within floating-point tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

"""Date partition queries and export of query results for download."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# These options let every value round-trip through CSV unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def select_day(
    df: DataFrame, year: int | str, month: int | str, day: int | str
) -> DataFrame:
    """Filter to one date partition. Date parts are compared as integers, so ``"01"`` matches 1."""
    return df.filter(
        (F.col("year") == int(year))
        & (F.col("month") == int(month))
        & (F.col("day") == int(day))
    )


def export_result(
    df: DataFrame, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Store a result in a new folder under ``output/query-results``, and return it as read back."""
    started_at = datetime.now(timezone.utc)
    export_dir = (
        f"{output_dir}/query-results/{started_at:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
    )
    writer, reader = df.write, df.sparkSession.read
    if file_format == "csv":
        # Nulls are written as empty fields and empty strings as ""; by default both are read as null.
        writer = writer.options(**_CSV_OPTIONS)
        reader = reader.options(**_CSV_OPTIONS, nullValue="\0")
    writer.save(export_dir, file_format)
    return reader.load(export_dir, file_format, df.schema)

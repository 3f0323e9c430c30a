"""Parse file notifications into object keys and their date partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions.binding import expand_struct
from embergrid.functions.clock import DATE_PARTS
from embergrid.functions.encoding import percent_decode
from embergrid.operators.readings import prepare_valid_readings

STATUS_DATED = 200
STATUS_UNDATED = 400
SMALL_FILE_BYTES = 1024 * 1024

_DATE_PARTITION_PATTERN = r"year=\d{4}/month=\d{1,2}/day=\d{1,2}"


def parse_file_notifications(notifications: DataFrame) -> DataFrame:
    """Explode notifications into one row per record, keeping duplicates.

    ``year``, ``month`` and ``day`` are strings taken from the first date partition path in the
    decoded key, with no date validation. Keys without such a path get ``status`` 400.
    """
    partition_path = F.regexp_substr("object_key", F.lit(_DATE_PARTITION_PATTERN))
    return (
        notifications.select(
            "notification_id", "sent_at", F.posexplode("records").alias("pos", "record")
        )
        .select(
            "notification_id",
            "sent_at",
            "pos",
            F.col("record.s3.bucket.name").alias("bucket"),
            F.col("record.s3.object.size").alias("size"),
            percent_decode(F.col("record.s3.object.key")).alias("object_key"),
        )
        .select(
            "*",
            expand_struct(
                F.struct(
                    F.str_to_map(partition_path, F.lit("/"), F.lit("=")).alias("parts")
                )
            ),
        )
        .withColumns({part: F.col("parts")[part] for part in DATE_PARTS})
        .withColumn(
            "status", F.when(F.isnull("parts"), STATUS_UNDATED).otherwise(STATUS_DATED)
        )
        .drop("parts")
    )


def decode(notifications: DataFrame) -> DataFrame:
    """Parse notifications with :func:`parse_file_notifications` and deduplicate redeliveries."""
    columns = ("notification_id", "pos", "bucket", "object_key", *DATE_PARTS, "status")
    return parse_file_notifications(notifications).select(*columns).distinct()


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Keep :func:`parse_file_notifications` rows with a date partition, casting its parts to integers."""
    dated_files = files.filter(F.col("status") == STATUS_DATED)
    return dated_files.withColumns(
        {part: F.col(part).cast("int") for part in DATE_PARTS}
    )


def filter_valid_date_files(files: DataFrame) -> DataFrame:
    """Keep :func:`filter_dated_files` rows with a valid calendar date, adding it as ``event_date``."""
    event_date = F.concat_ws("-", *DATE_PARTS).try_cast("date")
    return filter_dated_files(files.withColumn("event_date", event_date)).filter(
        F.isnotnull("event_date")
    )


def check_refresh_coverage(notifications: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile notifications with valid readings for each date that has either.

    A ``never_notified`` date is missing from the dashboard. A ``no_readings`` date triggered
    refreshes that found no data.
    """
    notification_counts = (
        filter_valid_date_files(parse_file_notifications(notifications))
        .groupBy("event_date")
        .agg(
            F.count_distinct("notification_id").alias("notifications"),
            F.max("sent_at").alias("last_sent"),
        )
    )
    reading_counts = (
        prepare_valid_readings(readings)
        .filter(F.isnotnull("event_date"))
        .groupBy("event_date")
        .agg(F.count("*").alias("reading_count"))
    )
    state = (
        F.when(F.isnull("notifications"), "never_notified")
        .when(F.isnull("reading_count"), "no_readings")
        .otherwise("served")
    )
    return (
        reading_counts.join(notification_counts, "event_date", "full")
        .withColumn("state", state)
        .fillna(0)
    )


def build_file_inventory(notifications: DataFrame) -> DataFrame:
    """Count files and bytes per bucket and date. An overwritten file counts once, at its latest size."""
    size = F.col("last.size")
    return (
        filter_dated_files(parse_file_notifications(notifications))
        .groupBy("bucket", *DATE_PARTS, "object_key")
        .agg(F.max(F.struct("sent_at", "notification_id", "pos", "size")).alias("last"))
        .groupBy("bucket", *DATE_PARTS)
        .agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum(size), F.lit(0)).alias("total_bytes"),
            F.count_if(size < SMALL_FILE_BYTES).alias("small_files"),
            F.max("last.sent_at").alias("last_sent"),
        )
    )

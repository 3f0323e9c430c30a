"""Time slicing and lag/lead for time series too large to sort in one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise_with_metrics

BUSY_DAY_ROWS = 10_000
ROWS_PER_TASK = 250_000
# A slice ID is its start minute followed by this many hash bucket bits, which spread series over tasks.
_SPREAD_BITS = 16


@dataclass(frozen=True)
class Slicing:
    """A partitioning of each series into daily slices, or one-minute slices on high-volume days.

    Series are hashed into a fixed number of buckets (lanes), and all series in a bucket share slice
    boundaries. Counting therefore shuffles one count per bucket and day, regardless of the number of
    series. ``tasks`` is the parallelism that keeps task load from growing with the input. ``largest``
    is an upper bound on rows per slice, excluding null timestamps. A slicing computed for a DataFrame
    is also valid for any subset of its rows.
    """

    keys: Sequence[str]
    time: str
    days: DataFrame
    n_rows: int
    tasks: int
    largest: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], time: str) -> "Slicing":
        """Build a slicing for ``rows`` from the row count per hash bucket and day."""
        counts = rows.groupBy(
            _slice_number(keys, time, clock.DAY).alias("_day")
        ).count()
        max_count = F.max(F.when(F.isnotnull("_day"), F.col("count")))
        days, metrics = materialise_with_metrics(
            counts, rows=F.sum("count"), largest=max_count
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_rows = metrics["rows"] or 0
        return cls(
            keys,
            time,
            days,
            n_rows,
            max(cores, n_rows // ROWS_PER_TASK),
            metrics["largest"] or 0,
        )

    @property
    def busy_days(self) -> DataFrame:
        """The high-volume days of each hash bucket, which are sliced by minute."""
        return self.days.filter(F.col("count") > BUSY_DAY_ROWS).select(
            "_day", F.lit(True).alias("_busy")
        )

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, an ID that increases with time, and ``_busy``, a flag for high-volume days."""
        dated_df = rows.withColumn(
            "_day", _slice_number(self.keys, self.time, clock.DAY)
        )
        busy = F.isnotnull("_busy")
        slice_id = F.when(
            busy, _slice_number(self.keys, self.time, clock.MINUTE)
        ).otherwise(F.col("_day"))
        flagged_df = look_up(dated_df, self.busy_days, ["_day"], "left")
        return flagged_df.select(
            *rows.columns, slice_id.alias("_slice"), busy.alias("_busy")
        )

    def count_slices(self, rows: DataFrame) -> tuple[DataFrame, "Slicing"]:
        """Return the ``count`` per non-null ``_slice``, and this slicing with an exact ``largest``.

        ``rows`` must be the data the slicing was built from. Daily counts are already available, so
        only hash buckets with a high-volume day are recounted.
        """
        day_counts = self.days.filter(
            F.col("count") <= BUSY_DAY_ROWS
        ).withColumnRenamed("_day", "_slice")
        if self.largest <= BUSY_DAY_ROWS:
            return day_counts.dropna(), self
        hot_buckets = self.busy_days.select(
            slice_lane("_day").alias("_lane")
        ).distinct()
        hot_rows = rows.join(
            F.broadcast(hot_buckets), _lane(self.keys) == F.col("_lane"), "left_semi"
        )
        counts = self.cut(hot_rows).filter("_busy").groupBy("_slice").count()
        slices, metrics = materialise_with_metrics(
            day_counts.union(counts).dropna(), largest=F.max("count")
        )
        return slices, replace(self, largest=metrics["largest"])


def _lane(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(1 << _SPREAD_BITS))


def _slice_number(keys: Sequence[str], time: str, seconds: int) -> Column:
    start_minute = clock.slot(time, seconds) * (seconds // clock.MINUTE)
    return F.shiftleft(start_minute, _SPREAD_BITS) + _lane(keys)


def slice_lane(slice_col: str = "_slice") -> Column:
    """Extract the hash bucket from a :class:`Slicing` slice ID. All slices of a series share a bucket."""
    return F.pmod(slice_col, F.lit(1 << _SPREAD_BITS))


def slice_start() -> Column:
    """Extract the start timestamp from the ``_slice`` column of a :class:`Slicing`."""
    return F.timestamp_seconds(F.shiftright("_slice", _SPREAD_BITS) * clock.MINUTE)


def max_per_timestamp(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Return the maximum ``value_col`` per series and ``time``, with its :class:`Slicing` ``_slice``.

    The output is partitioned by slice, so a window within slices needs no further shuffle. If a minute
    may exceed ``BUSY_DAY_ROWS``, high-volume days are pre-aggregated so that a stuck clock repeating
    one timestamp cannot overload a task. That costs a scan, as does counting if no ``slicing`` is given.
    """
    slicing = slicing or Slicing.of(rows, keys, time)
    df = slicing.cut(rows.select(*keys, time, value_col))
    group_cols = ["_slice", *keys, time]

    def aggregate_max(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*group_cols).agg(F.max(value_col).alias(value_col))

    if slicing.largest > BUSY_DAY_ROWS:
        df = (
            df.filter("NOT _busy")
            .select(*group_cols, value_col)
            .union(aggregate_max(df.filter("_busy")))
        )
    return aggregate_max(df.repartition(slicing.tasks, "_slice"))


def with_adjacent_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    bursts: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next``: structs with ``columns`` of the adjacent rows, or null.

    ``order_by`` must start with a timestamp and be unique within a series. This is equivalent to ``lag``
    and ``lead`` partitioned by ``keys``, but no task sorts a whole series. The first window runs within
    each slice: the existing ``_slice`` column, or else the row's minute. The second brings together only
    the first and last row of each slice, at most 2,880 a day regardless of a station's event rate;
    interior rows stay partitioned by slice. ``where`` filters the result, and is applied to interior
    rows before the second shuffle.

    Set ``bursts`` if the row count per minute is unbounded, to slice by equal-sized range partitions
    instead. That costs an extra shuffle and scans ``rows`` twice.
    """
    if bursts:
        df = rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    elif "_slice" in rows.columns:
        df = rows
    else:
        df = rows.withColumn("_slice", clock.slot(order_by[0], clock.MINUTE))
    predicate = F.lit(True) if where is None else where
    row = F.struct(*columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order_by)
    is_interior = F.isnotnull("previous") & F.isnotnull("next")
    return (
        df.withColumns(
            {
                "previous": F.lag(row).over(slice_window),
                "next": F.lead(row).over(slice_window),
            }
        )
        .filter(~is_interior | predicate)
        .withColumn("_inner_slice", F.when(is_interior, F.col("_slice")))
        .withColumns(
            {
                "previous": F.coalesce("previous", F.lag(row).over(boundary_window)),
                "next": F.coalesce("next", F.lead(row).over(boundary_window)),
            }
        )
        .filter(predicate)
        .drop("_slice", "_inner_slice")
    )


def spans(
    rows: DataFrame, keys: Sequence[str], time: str, seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate each series to its ``first_time`` and ``last_time`` per tumbling window of ``seconds``.

    A gap longer than ``seconds`` cannot fall within a span, so the spans suffice to detect such gaps.
    """
    return (
        rows.groupBy(*keys, clock.slot(time, seconds).alias("_slot"))
        .agg(
            F.min(time).alias("first_time"), F.max(time).alias("last_time"), *aggregates
        )
        .drop("_slot")
    )

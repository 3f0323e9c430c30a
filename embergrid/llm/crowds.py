"""Link near duplicates in large clusters without pairwise comparison.

The core of a cluster (the ``crowd`` column) is the shingles found in most of its sets. Two sets that
contain ``j`` and ``k`` of the core's ``c`` shingles overlap by at least ``j + k - c``. The similarity
test on that lower bound splits into one term per set, its slack: two sets whose slacks sum to 0 or
more are guaranteed to be similar. This holds for any core, so a poor choice affects run time but
never the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.scaling.joins import broadcast_if_small, look_up
from embergrid.scaling.workspace import materialise

CLIQUE_SCHEMA = "set_id bigint, circle bigint, n_others bigint"


def find_cliques(
    sets: DataFrame,
    home_buckets: DataFrame,
    percent: int,
    size_threshold: int,
    mutual: bool,
) -> DataFrame:
    """Return each proven clique member's ``set_id``, with the clique's minimum set id as ``circle``.

    ``sets`` provides each set's ``n_shingles``, shared ``shingles`` and ``copies``. ``home_buckets``
    provides its blocking key, ``home``, and its prefix ``buckets``. Only ``home`` groups with more
    than ``size_threshold`` sets are considered.

    If ``mutual`` is true, every pair of members is linked. Otherwise members need only link to the
    set with the most slack, which admits sets twice as far from the core. ``n_others`` counts the
    documents in the clique's other sets.
    """
    majority_buckets = _find_majority_items(
        home_buckets, "home", "buckets", size_threshold
    )
    assignments = look_up(
        home_buckets.select("set_id", "home"),
        _merge_home_buckets(majority_buckets),
        ["home"],
    ).drop("home")
    clustered_sets = sets.join(broadcast_if_small(assignments), "set_id")
    # The collected list is bounded: a core is always smaller than twice the mean set size.
    cores = (
        _find_majority_items(clustered_sets, "crowd", "shingles", size_threshold)
        .groupBy("crowd")
        .agg(F.collect_list("item").alias("core"))
    )
    scored = materialise(
        look_up(clustered_sets, cores, ["crowd"]).select(
            "set_id", "crowd", "copies", _similarity_slack(percent).alias("slack")
        )
    )
    if mutual:
        members = scored.filter("slack >= 0")
    else:
        max_slacks = scored.groupBy("crowd").agg(F.max("slack").alias("most_slack"))
        members = look_up(scored, max_slacks, ["crowd"]).filter(
            "slack + most_slack >= 0"
        )
    totals = members.groupBy("crowd").agg(
        F.min("set_id").alias("circle"), F.sum("copies").alias("n_docs")
    )
    return look_up(members, totals, ["crowd"]).select(
        "set_id", "circle", (F.col("n_docs") - F.col("copies")).alias("n_others")
    )


def _find_majority_items(
    df: DataFrame, group_col: str, items_col: str, size_threshold: int
) -> DataFrame:
    """Return each ``item`` found in over half of a group's rows, for groups larger than ``size_threshold``."""
    group_sizes = (
        df.groupBy(group_col)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > size_threshold)
    )
    return (
        look_up(df.select(group_col, items_col), group_sizes, [group_col])
        .select(group_col, "n_rows", F.explode(items_col).alias("item"))
        .groupBy(group_col, "n_rows", "item")
        .count()
        .filter("2 * count > n_rows")
        .select(group_col, "item")
    )


def _merge_home_buckets(majority_buckets: DataFrame) -> DataFrame:
    """Map each ``home`` to a cluster id, ``crowd``.

    Near duplicates of one text may be spread over several ``home`` groups with similar buckets.
    """
    min_homes = majority_buckets.groupBy("item").agg(F.min("home").alias("crowd"))
    return (
        majority_buckets.join(min_homes, "item")
        .groupBy("home")
        .agg(F.min("crowd").alias("crowd"))
    )


def _similarity_slack(percent: int) -> Column:
    """Return a set's term of ``(100 + percent) * overlap - percent * sizes``, doubled to stay an integer."""
    core_overlap = F.size(F.array_intersect("shingles", "core")).cast("long")
    return (100 + percent) * (2 * core_overlap - F.size("core")) - 2 * percent * F.col(
        "n_shingles"
    )

"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles to reach the similarity threshold.
3. Sort each remaining set's shingles in one global order, rarest first. Two similar sets must then
   share a shingle in their prefixes, with enough shingles left after it (prefix and positional
   filtering).
4. Collapse equivalent sets, which differ only in unique shingles (such as filled-in forms), into
   one representative.
5. In each large near-duplicate cluster, find the clique of sets that are close enough to the common
   core to be provably linked.
6. Group sets that share prefix shingles into blocks of bounded size.
7. Join blocks that share a prefix shingle using a prefix tree, unless they are in the same clique.
8. Compute the connected components of the links.

No step samples or caps the candidates, or enumerates all pairs in a group. Exact duplicates,
equivalent sets and cliques take linear time at any size. Only the sets outside a cluster's clique
must be compared with the cluster block by block.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.llm import ragged
from embergrid.llm.batches import apply_kernel, text_of
from embergrid.llm.crowds import CLIQUE_SCHEMA, find_cliques
from embergrid.llm.prefix_tree import join_blocks
from embergrid.llm.words import NON_BLANK, shingles, split_words
from embergrid.scaling.components import connected_components
from embergrid.scaling.joins import (
    broadcast_if_small,
    null_safe_join,
    look_up,
    salted_join,
)
from embergrid.scaling.workspace import (
    materialise,
    materialise_with_metrics,
    empty_dataframe,
    shared_folder,
    write_and_reload_at,
)
from embergrid.sources.files import ManagedFolder

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000
# For up to this many blocks of near duplicates, a direct join is faster than clique detection.
CROWD_BLOCKS = 32
# The prefilter checks this many percentage points more of a set's shingles than it must prove unique.
_SCREEN_MARGIN = 10
# Sentinel clique id for sets outside any clique. It is smaller than every set id.
_NO_CLIQUE = -1


def similarity_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Compute ``n_shingles``, ``component_id`` and ``n_links`` for each (``doc_id``, ``text``) row.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document's shingle set contains its
    distinct n-grams of ``width`` words, or one shingle of all its words if it is shorter. Two
    documents are linked if their Jaccard similarity is at least ``percent`` per cent. ``n_links``
    counts the other rows linked to a row, and ``component_id`` is the minimum document id in its
    connected component, including its own.

    Text that is null or has no words yields an empty set and has no links. Every row is a separate
    document, so duplicate rows link to each other. A row with a null id links normally but never
    supplies the component id. Empty input yields an empty result. Shingles are compared by 64-bit
    hashes, and whole sets by 128-bit hashes.
    """
    return _self_join(docs, width, percent, block_sets, count_links=True)


def near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return the same components as :func:`similarity_classes`, with a ``linked`` flag instead of a count.

    Without counts, near duplicates in a cluster need no pairwise comparison once each is known to
    link to its central text. Nulls, duplicates and empty input are handled the same way in both.
    """
    components = _self_join(docs, width, percent, block_sets, count_links=False)
    return components.select(
        "doc_id", "n_shingles", "component_id", (F.col("n_links") > 0).alias("linked")
    )


def _self_join(
    docs: DataFrame, width: int, percent: int, block_sets: int, count_links: bool
) -> DataFrame:
    """Run the self-join. If ``count_links`` is false, ``n_links`` only indicates whether any link exists."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    docs = docs.select("doc_id", "text")
    scratch = ManagedFolder(docs.sparkSession, shared_folder(docs.sparkSession))
    try:
        shingled_docs = write_and_reload_at(
            _shingle_documents(docs, width, 100 - percent + _SCREEN_MARGIN),
            f"{scratch.path}/profiles",
        )
        sets = materialise(_find_candidate_sets(shingled_docs, percent))
        ordered = _order_shared_shingles(
            docs, sets.filter("linkable"), width, percent, scratch.path
        )
        equivalent_sets = materialise(_find_equivalent_sets(ordered, percent))
        links = materialise(
            _join_in_blocks(
                _collapse_equivalent_sets(ordered, equivalent_sets),
                percent,
                block_sets,
                count_links,
            )
        )
        fingerprints = materialise(shingled_docs.drop("shingles"))
    finally:
        scratch.remove()
    return look_up(
        fingerprints,
        _assign_components(sets, equivalent_sets, links),
        ["fingerprint"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _shingle_documents(
    docs: DataFrame, width: int, hash_range_percent: int = 100
) -> DataFrame:
    """Compute each document's shingle count, fingerprint and shingles in the given share of the hash range."""
    schema = "n_shingles bigint, fingerprint binary, shingles array<bigint>"
    kernel = partial(
        _compute_shingle_sets, width, (2**64 - 1) * min(hash_range_percent, 100) // 100
    )
    return docs.select(
        "doc_id", apply_kernel(docs.sparkSession, kernel, schema, text_of())
    )


def _compute_shingle_sets(width: int, highest_listed: int, texts: pa.Array) -> list:
    hashes, _, _, bounds = shingles(split_words(texts, NON_BLANK), width)
    for start, end in pairwise(bounds):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    hashes, bounds = hashes[is_new[:-1]], ragged.lengths_to_bounds(is_new)[bounds]
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(bounds)
    ]
    in_range = hashes <= highest_listed
    shingle_lists = ragged.to_arrow(
        hashes[in_range].view(np.int64), ragged.lengths_to_bounds(in_range)[bounds]
    )
    return [np.diff(bounds), fingerprints, shingle_lists]


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the threshold."""
    return F.expr(f"(n_shingles * {percent} + 99) DIV 100")


def _meets_similarity_threshold(
    overlap: Column, other_size: Column, percent: int
) -> Column:
    """Check whether sharing ``overlap`` shingles with a set of ``other_size`` meets the Jaccard threshold."""
    return (
        overlap.cast("long") * (100 + percent)
        >= (F.col("n_shingles") + other_size) * percent
    )


def _find_candidate_sets(shingled_docs: DataFrame, percent: int) -> DataFrame:
    """Return the distinct sets that have duplicates or may be ``linkable``, each with a ``set_id``.

    All documents keep the same part of the hash range, so a shingle seen in only one set is
    guaranteed to be unique. This prunes most documents at a fraction of a full count's shuffle cost.
    """
    set_hash = F.xxhash64("fingerprint").alias("holder")
    unique_counts = (
        shingled_docs.select(set_hash, "shingles")
        .select("holder", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .filter(F.col("holder") == F.col("last_holder"))
        .groupBy("holder")
        .agg(F.count("*").alias("n_unique"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_unique", F.lit(0))
    # A hash collision combines the unique counts of different sets, making them unsafe to prune on.
    has_collision = F.count("*").over(Window.partitionBy("holder")) > 1
    return (
        shingled_docs.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
        .select("*", set_hash)
        .join(unique_counts, "holder", "left")
        .withColumn("linkable", (max_overlap >= _min_overlap(percent)) | has_collision)
        .filter(F.col("linkable") | (F.col("copies") > 1))
        .select(
            F.monotonically_increasing_id().alias("set_id"),
            "fingerprint",
            "doc_id",
            "copies",
            "linkable",
        )
    )


def _order_shared_shingles(
    docs: DataFrame, sets: DataFrame, width: int, percent: int, scratch_path: str
) -> DataFrame:
    """Return each set's shared ``shingles``, rarest first, dropping sets with too few to link."""
    candidate_docs = null_safe_join(
        docs, broadcast_if_small(sets.select("doc_id")), ["doc_id"], "left_semi"
    )
    full_sets = (
        _shingle_documents(candidate_docs, width)
        .drop("doc_id")
        .join(sets.drop("doc_id", "linkable"), "fingerprint")
    )
    full_sets = write_and_reload_at(
        full_sets.dropDuplicates(["fingerprint"]).drop("fingerprint"),
        f"{scratch_path}/whole",
    )

    postings = full_sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    frequencies = write_and_reload_at(frequencies, f"{scratch_path}/frequencies")
    ordered = (
        salted_join(postings, frequencies, ["shingle"], rows_per_key="frequency")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "shared"
            )
        )
        .join(full_sets.drop("shingles"), "set_id")
        .filter(F.size("shared") >= _min_overlap(percent))
        .withColumns(
            {
                "shingles": F.col("shared.shingle"),
                "frequencies": F.col("shared.frequency"),
            }
        )
        .drop("shared")
    )
    return write_and_reload_at(ordered, f"{scratch_path}/ordered")


def _find_equivalent_sets(ordered: DataFrame, percent: int) -> DataFrame:
    """Find sets with the same size and shared shingles, which therefore link to the same other sets.

    Each group's representative, ``stand_in``, is its minimum set id, and ``all_copies`` is its total
    document count. ``mutual`` is true if the group's sets also link to each other.
    """
    n_shared = F.size("shingles").cast("long")
    signatures = ordered.select(
        "set_id",
        "copies",
        F.struct(
            "n_shingles", F.xxhash64("shingles"), F.xxhash64(n_shared, "shingles")
        ).alias("outline"),
        _meets_similarity_threshold(n_shared, F.col("n_shingles"), percent).alias(
            "mutual"
        ),
    )
    groups = (
        signatures.groupBy("outline")
        .agg(
            F.min("set_id").alias("stand_in"),
            F.sum("copies").alias("all_copies"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return look_up(signatures, groups, ["outline"]).select(
        "set_id", "stand_in", "all_copies", "mutual"
    )


def _collapse_equivalent_sets(
    ordered: DataFrame, equivalent_sets: DataFrame
) -> DataFrame:
    return (
        ordered.join(broadcast_if_small(equivalent_sets), "set_id", "left")
        .filter(F.isnull("stand_in") | (F.col("stand_in") == F.col("set_id")))
        .withColumn("copies", F.coalesce("all_copies", "copies"))
        .select(*ordered.columns)
    )


def _homes(ordered: DataFrame, percent: int) -> tuple[DataFrame, int]:
    """Return each set's blocking key (``home``) and prefix ``buckets``, and the largest bucket size.

    A bucket contains the sets that share a prefix shingle, and shingles shared by the same sets map
    to one bucket. ``home`` is the minimum set id across a set's buckets, which co-locates near
    duplicates.

    Two sets only need to be paired at their first common shingle, so their overlap is bounded by
    the shingles each has ``remaining`` from there. If they link, the smaller set's bound also meets
    the threshold against its own size. A shingle with no such set gets no bucket, which avoids
    pairing texts that only share a passage.
    """
    prefix = F.slice(
        "shingles", 1, (F.size("shingles") - _min_overlap(percent) + 1).cast("int")
    )
    size = F.col("n_shingles")
    remaining = F.col("remaining")
    prefixes = (
        ordered.select(
            "set_id", size, F.size("shingles").alias("n_shared"), prefix.alias("prefix")
        )
        .select(
            "set_id", size, "n_shared", F.posexplode("prefix").alias("place", "shingle")
        )
        .select(
            "set_id",
            size,
            "shingle",
            (F.col("n_shared") - F.col("place")).alias("remaining"),
        )
    )
    buckets = prefixes.groupBy("shingle").agg(
        F.count("*").alias("n_sets"),
        F.min("set_id").alias("leader"),
        F.bit_xor(F.xxhash64("set_id")).alias("bucket"),
        F.min(
            F.when(_meets_similarity_threshold(remaining, size, percent), size)
        ).alias("least_size"),
    )
    buckets = buckets.filter("n_sets > 1 AND least_size IS NOT NULL")
    buckets, metrics = materialise_with_metrics(buckets, fullest=F.max("n_sets"))
    home_buckets = materialise(
        salted_join(prefixes, buckets, ["shingle"], rows_per_key="n_sets")
        .filter(_meets_similarity_threshold(remaining, F.col("least_size"), percent))
        .groupBy("set_id", "n_shingles")
        .agg(F.min("leader").alias("home"), F.collect_set("bucket").alias("buckets"))
    )
    return home_buckets, metrics["fullest"] or 0


def _assign_blocks(
    home_buckets: DataFrame, cliques: DataFrame, block_sets: int
) -> DataFrame:
    """Return each set's clique id (``circle``), ``block`` and ``buckets``.

    Sets are blocked by clique, or by ``home`` if they are not in one. Large groups are salted.
    """
    clique_id = F.coalesce("circle", F.lit(_NO_CLIQUE))
    members = home_buckets.join(
        broadcast_if_small(cliques.select("set_id", "circle")), "set_id", "left"
    )
    group_key = F.xxhash64(clique_id, F.coalesce("circle", "home"))
    members = members.withColumns({"party": group_key, "circle": clique_id})
    blocks_needed = F.greatest(
        F.count("*") / block_sets, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    large_groups = (
        members.groupBy("party")
        .agg(F.ceil(blocks_needed).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    block_id = F.xxhash64("party", F.pmod(F.xxhash64("set_id"), "n_blocks")).alias(
        "block"
    )
    return look_up(members, large_groups, ["party"], "left").select(
        "set_id", "circle", block_id, "buckets"
    )


def _meetings(placed: DataFrame) -> DataFrame:
    """Return the block pairs (``tree``, ``probe``) that share a bucket and are not in the same clique.

    A block outside any clique is also paired with itself. Blocks are paired with whole cliques
    first, so pairs within a clique are never generated.
    """
    block_buckets = placed.select(
        "circle", "block", F.explode("buckets").alias("bucket")
    ).distinct()
    build_side = block_buckets.withColumnsRenamed(
        {"block": "tree", "circle": "own_circle"}
    )
    probe_side = block_buckets.withColumnRenamed("block", "probe")
    non_clique_pairs = (
        build_side.filter(F.col("own_circle") == _NO_CLIQUE)
        .join(probe_side, "bucket")
        .filter((F.col("circle") != _NO_CLIQUE) | (F.col("tree") <= F.col("probe")))
    )
    cross_clique_pairs = (
        build_side.filter(F.col("own_circle") != _NO_CLIQUE)
        .join(block_buckets.select("bucket", "circle").distinct(), "bucket")
        .filter(F.col("own_circle") < F.col("circle"))
        .join(probe_side, ["bucket", "circle"])
    )
    return (
        non_clique_pairs.select("tree", "probe")
        .union(cross_clique_pairs.select("tree", "probe"))
        .distinct()
    )


def _join_in_blocks(
    ordered: DataFrame, percent: int, block_sets: int, count_links: bool
) -> DataFrame:
    """Return the links within cliques and those found by the prefix-tree join of each block pair.

    Each set belongs to one block, so each link is found exactly once.
    """
    home_buckets, max_bucket_size = _homes(ordered, percent)
    if max_bucket_size > CROWD_BLOCKS * block_sets:
        cliques = find_cliques(
            ordered, home_buckets, percent, block_sets, mutual=count_links
        )
    else:
        cliques = empty_dataframe(ordered.sparkSession, CLIQUE_SCHEMA)
    block_assignments = _assign_blocks(home_buckets, cliques, block_sets)
    block_pairs = _meetings(block_assignments).withColumn(
        "block", F.explode(F.array_distinct(F.array("tree", "probe")))
    )
    pair_members = block_assignments.select("set_id", "block").join(
        block_pairs, "block"
    )
    return (
        ordered.join(pair_members, "set_id")
        .withColumn("stored", F.col("block") == F.col("tree"))
        .groupBy("tree", "probe")
        .applyInArrow(
            lambda table: join_blocks(percent, table),
            "set_id bigint, anchor bigint, n_links bigint",
        )
        .unionByName(
            cliques.withColumnsRenamed({"circle": "anchor", "n_others": "n_links"})
        )
    )


def _assign_components(
    sets: DataFrame, equivalent_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` per ``fingerprint``, for sets with a duplicate or a link."""
    roots = connected_components(
        links.select(F.col("set_id").alias("node"), F.col("anchor").alias("link"))
    )
    degrees = links.groupBy(F.col("set_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    duplicate_group_size = F.when(F.col("mutual"), F.col("all_copies")).otherwise(
        F.col("copies")
    )
    members = materialise(
        sets.join(equivalent_sets, "set_id", "left")
        .withColumn("node", F.coalesce("stand_in", "set_id"))
        .transform(look_up, roots.join(degrees, "node"), ["node"], "left")
        .select(
            "fingerprint",
            "doc_id",
            F.coalesce("root", F.when(F.col("mutual"), F.col("node")), "set_id").alias(
                "root"
            ),
            (F.coalesce("n_links", F.lit(0)) + duplicate_group_size - 1).alias(
                "n_links"
            ),
        )
        .filter("n_links > 0")
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return look_up(members, component_ids, ["root"]).select(
        "fingerprint", "component_id", "n_links"
    )

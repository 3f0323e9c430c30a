"""Detect benchmark contamination in training data and remove the affected passages or documents."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.llm import ragged
from embergrid.llm.batches import apply_kernel, text_of
from embergrid.llm.words import (
    ALPHANUMERIC,
    TokenisedBatch,
    scatter,
    shingles,
    split_words,
    window_hashes,
)
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Size limit for the benchmark text in one broadcast. For prose, the index is about six times as large.
INDEX_TEXT_BYTES = 16 * 1024 * 1024

_MATCHES_SCHEMA = (
    "n_words bigint, hit_words array<int>, item_ids array<string>, "
    "spans array<struct<start bigint, end bigint>>, cut_text string"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    index_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Find n-gram overlap between documents (``doc_id``, ``text``) and a benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is an n-gram of ``window`` words from a benchmark item, or the whole item if it is shorter. A
    document word matches if it lies within an occurrence of a window. Occurrences are looked up by
    hash and verified byte by byte.

    The result has ``n_words``, the matched word count ``n_hit``, the matched ``item_ids`` as sorted
    strings, the matched ``spans`` as code point offsets, and ``clean_text`` with those spans removed.
    ``contaminated`` is true if there is a match and at least ``percent`` per cent of the words match.

    Null text has no words, in either input. An item with a null id still matches but is omitted
    from ``item_ids``, and a duplicate item is listed once. Null and duplicate document ids are
    preserved. An empty benchmark matches nothing, and empty ``docs`` yields an empty result.

    A benchmark of up to ``index_bytes`` is broadcast, and documents are read once without a shuffle.
    A larger one is split into shards of that size, with one pass over the documents per shard.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def match_shard(shard: DataFrame, hit_words: Column, item_ids: Column) -> Column:
        index = spark.sparkContext.broadcast(
            tuple(_build_window_index(shard.toArrow(), window))
        )
        return apply_kernel(
            spark,
            partial(_scan_batch, index),
            _MATCHES_SCHEMA,
            text_of(),
            hit_words,
            item_ids,
        )

    *earlier_shards, last_shard = _split_benchmark(benchmark, index_bytes)
    prior_hit_cols = F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")
    if earlier_shards:
        docs = docs.withColumn("digest", F.sha2("text", 256))
        hits = None
        for shard in earlier_shards:
            new_hits = docs.select(
                "digest", match_shard(shard, *prior_hit_cols)
            ).filter(F.size("hit_words") > 0)
            hits = materialise(_merge_hits(hits, new_hits))
        docs = look_up(docs, hits, ["digest"], "left")
        prior_hit_cols = (F.col("words_so_far"), F.col("items_so_far"))

    n_hit = F.size("hit_words").cast("long")
    return docs.select(
        "doc_id", "text", match_shard(last_shard, *prior_hit_cols)
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        "spans",
        F.coalesce("cut_text", "text").alias("clean_text"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    packed_docs = docs.select(F.struct("*").alias("doc_id"), "text")
    return (
        find_contamination(packed_docs, benchmark, **options)
        .filter("NOT contaminated")
        .select("doc_id.*")
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into shards of at most ``max_bytes``, excluding each shard's largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_of().alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), n_shards)
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_shard_bytes = shard_sizes.agg(F.max("load")).first()[0] or 0
        if largest_shard_bytes <= max_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = math.ceil(n_shards * largest_shard_bytes / max_bytes)


def _merge_hits(hits: DataFrame | None, new_hits: DataFrame) -> DataFrame:
    """Merge one pass's matches with those of earlier passes, keeping one row per distinct text."""
    aliases = {"hit_words": "words_so_far", "item_ids": "items_so_far"}
    new_hits = new_hits.groupBy("digest").agg(
        *(F.first(old).alias(new) for old, new in aliases.items())
    )
    if hits is None:
        return new_hits
    merge_exprs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in aliases.values()
    )
    return hits.unionByName(new_hits).groupBy("digest").agg(*merge_exprs)


class _WindowIndex(NamedTuple):
    """Benchmark windows sorted by hash, with a bitmap prefilter that rejects most non-matches."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]
    widths: list[int]
    bits: int
    occupied: np.ndarray

    def occurrences(
        self, words: TokenisedBatch
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield the text index, first word index, width and item ids of each verified window match."""
        match_cache = {}
        for width, hashes in window_hashes(words, max(self.widths, default=1)):
            if width not in self.widths:
                continue
            first_words = np.flatnonzero(self.occupied[scatter(hashes, self.bits)])
            text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
            lows, highs = (
                np.searchsorted(self.hashes, hashes[first_words], side)
                for side in ("left", "right")
            )
            is_candidate = (lows < highs) & (
                first_words + width <= words.bounds[text_indices + 1]
            )
            columns = (
                text_indices,
                first_words,
                words.starts[first_words],
                words.ends[first_words + width - 1],
                lows,
                highs,
            )
            for text_index, first_word, start, end, low, high in zip(
                *(column[is_candidate].tolist() for column in columns)
            ):
                passage = words.data[start:end]
                if passage not in match_cache:
                    match_cache[passage] = self._holders(
                        passage.split(), range(low, high)
                    )
                if match_cache[passage]:
                    yield text_index, first_word, width, match_cache[passage]

    def _holders(self, words: list[bytes], window_indices: range) -> frozenset:
        matches = (
            i
            for i in window_indices
            if self.data[self.starts[i] : self.ends[i]].split() == words
        )
        return frozenset(self.item_ids[self.items[i]] for i in matches)


def _build_window_index(items: pa.Table, window: int) -> _WindowIndex:
    words = split_words(items["text"], ALPHANUMERIC)
    windows = shingles(words, window)
    order = np.argsort(windows.hashes)
    bits = max((8 * len(order)).bit_length(), 18)
    occupied = np.zeros(1 << bits, bool)
    occupied[scatter(windows.hashes, bits)] = True
    return _WindowIndex(
        data=words.data,
        hashes=windows.hashes[order],
        starts=words.starts[windows.firsts][order].astype(np.uint32),
        ends=words.ends[windows.firsts + windows.widths - 1][order].astype(np.uint32),
        items=ragged.parent_indices(np.diff(windows.bounds))[order].astype(np.uint32),
        item_ids=items["item_id"].to_pylist(),
        widths=np.unique(windows.widths).tolist(),
        bits=bits,
        occupied=occupied,
    )


def _scan_batch(
    index: Broadcast, texts: pa.Array, known_words: pa.Array, known_items: pa.Array
) -> list:
    """Match a batch of texts against the index and merge in the matches from earlier passes."""
    words = split_words(texts, ALPHANUMERIC)
    hit_mask = np.zeros(len(words.starts), bool)
    positions, bounds = ragged.from_arrow(known_words)
    hit_mask[np.repeat(words.bounds[:-1], np.diff(bounds)) + positions.to_numpy()] = (
        True
    )
    matched_items = defaultdict(set)
    for text_index, first_word, width, items in _WindowIndex(*index.value).occurrences(
        words
    ):
        hit_mask[first_word : first_word + width] = True
        matched_items[text_index].add(items)

    hit_words, item_ids, spans, clean_texts = (
        [default] * len(texts) for default in ([], [], [], None)
    )
    for text_index in np.flatnonzero(ragged.segment_sums(hit_mask, words.bounds)):
        word_slice = slice(words.bounds[text_index], words.bounds[text_index + 1])
        hit_words[text_index] = np.flatnonzero(hit_mask[word_slice]).tolist()
        item_ids[text_index] = sorted(
            set(known_items[text_index].as_py() or ()).union(*matched_items[text_index])
            - {None}
        )
        run_starts, run_ends = ragged.find_true_runs(hit_mask[word_slice])
        byte_ranges = np.column_stack(
            [words.starts[word_slice][run_starts], words.ends[word_slice][run_ends - 1]]
        )
        spans[text_index], clean_texts[text_index] = _remove_passages(
            texts[text_index].as_py().encode(), byte_ranges - words.origins[text_index]
        )
    return [np.diff(words.bounds), hit_words, item_ids, spans, clean_texts]


def _remove_passages(
    text: bytes, byte_ranges: np.ndarray
) -> tuple[list[tuple[int, int]], str]:
    """Return the byte ranges as code point spans, and the text with those spans removed."""
    spans = []
    clean_segments = []
    byte_offset = 0
    char_offset = 0
    for start, end in byte_ranges.tolist():
        clean_segments.append(text[byte_offset:start].decode())
        span_start = char_offset + len(clean_segments[-1])
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode())
        spans.append((span_start, char_offset))
    return spans, "".join(clean_segments) + text[byte_offset:].decode()

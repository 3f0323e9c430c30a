"""A naive Bayes language classifier over hashed byte trigrams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.llm import ragged
from embergrid.llm.batches import limit_arrow_batch_size, text_of
from embergrid.llm.words import (
    ALPHABETIC,
    SPACE,
    read_uint64_at,
    normalise_texts,
    scatter,
)

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 128

_BUCKET_BITS = 17
_SLICE_BYTES = 256 * 1024
# Assumed fraction of trigrams in any language that are noise, such as names and quotations.
_NOISE_WEIGHT = 0.01
# Fixed-point units per nat. Integer weights keep a text's score independent of its batch.
_FIXED_POINT_SCALE = 1000


class LanguageModel(NamedTuple):
    """Log-likelihood ratios against random bytes, for each language and trigram bucket."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> list:
        """Return each text's letter byte count and log-likelihoods, the last for an unknown language."""
        n_letters = np.zeros(len(texts), np.int64)
        totals = np.zeros((len(texts), len(self.languages) + 1), np.int64)
        for buckets, offsets in _iter_trigram_buckets(texts):
            n_letters += np.diff(offsets)
            for language_index, weights in enumerate(self.weights):
                totals[:, language_index] += ragged.segment_sums(
                    weights[buckets], offsets
                )
        # Each byte appears in three trigrams, so divide by three to count it once.
        scores = totals.ravel() / (3 * _FIXED_POINT_SCALE)
        return [
            n_letters,
            ragged.to_arrow(scores, np.arange(len(texts) + 1) * totals.shape[1]),
        ]


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``pt-BR``, or an empty string if there is none."""
    return F.coalesce(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{1,16})", 1), F.lit("")
    )


def fit_language_model(
    labelled_docs: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model for the ``max_languages`` most frequent languages in (``doc_id``, ``text``, ``lang``).

    Each language is trained on a hash sample of about ``rows_per_language`` full texts, or on all its
    texts if it has fewer. Unlabelled rows are ignored. The model uses 256 KB per language.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    docs = labelled_docs.select(
        "doc_id", "text", language_code(F.col("lang")).alias("lang")
    )
    docs = docs.filter(~F.col("lang").isin("", UNDETERMINED))
    doc_counts = dict(
        docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    languages = sorted(doc_counts)
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    if languages:
        language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast(
            "int"
        )
        n_docs = F.get(
            F.lit([doc_counts[language] for language in languages]), language_index
        )
        sparse_counts = (
            docs.filter(
                F.pmod(F.xxhash64("doc_id", "text"), n_docs) < rows_per_language
            )
            .select(language_index.alias("language"), text_of().alias("text"))
            .mapInArrow(_count_trigrams, "cell bigint, n bigint")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    likelihood_ratios = (1 - _NOISE_WEIGHT) * probabilities * (
        1 << _BUCKET_BITS
    ) + _NOISE_WEIGHT
    return LanguageModel(
        languages,
        np.rint(_FIXED_POINT_SCALE * np.log(likelihood_ratios)).astype(np.int16),
    )


def _iter_trigram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the trigrams centred on each letter byte, with per-text offsets.

    The input is processed in slices to limit the memory overhead of very large texts.
    """
    data, text_offsets = normalise_texts(pc.utf8_lower(texts), ALPHABETIC)
    for start in range(0, len(data), _SLICE_BYTES):
        letter_positions = start + np.flatnonzero(
            np.frombuffer(data, np.uint8)[start : start + _SLICE_BYTES] != SPACE
        )
        buckets = scatter(
            read_uint64_at(data, letter_positions - 1) & 0xFFFFFF, _BUCKET_BITS
        )
        yield buckets, np.searchsorted(letter_positions, text_offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for buckets, offsets in _iter_trigram_buckets(batch["text"]):
            language_indices = np.repeat(
                batch["language"].to_numpy().astype(np.int64), np.diff(offsets)
            )
            flat_indices, counts = np.unique(
                language_indices << _BUCKET_BITS | buckets, return_counts=True
            )
            yield pa.record_batch({"cell": flat_indices, "n": counts})

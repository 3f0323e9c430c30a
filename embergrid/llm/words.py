"""Vectorised word splitting and hashing for text batches, without creating a Python object per word.

Separators are ASCII, so texts can be processed directly as UTF-8 bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from embergrid.llm import ragged

SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
# Translation tables that lower-case A-Z and turn each separator into a space.
NON_BLANK = b"".join(b" " if byte.isspace() else byte.lower() for byte in _BYTES)
ALPHANUMERIC = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
ALPHABETIC = b"".join(
    byte.lower() if byte.isalpha() or not byte.isascii() else b" " for byte in _BYTES
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenisedBatch(NamedTuple):
    """A batch of texts split into words, where word ``j`` is ``data[starts[j]:ends[j]]``.

    Text ``i`` starts at byte offset ``origins[i]`` and contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def normalise_texts(
    texts: pa.Array, translation_table: bytes
) -> tuple[bytes, np.ndarray]:
    """Return the translated texts in one buffer, each surrounded by spaces, and their start offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    text_offsets = ragged.lengths_to_bounds([len(text) + 1 for text in encoded]) + 1
    return (
        b" ".join([b"", *encoded, b" " * 8]).translate(translation_table),
        text_offsets,
    )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenisedBatch:
    """Normalise texts with a translation table and split them into words."""
    data, text_offsets = normalise_texts(texts, translation_table)
    starts, ends = ragged.find_true_runs(np.frombuffer(data, np.uint8) != SPACE)
    return TokenisedBatch(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def read_uint64_at(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each of the given byte offsets."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets]


def scatter(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map each uint64 key to a slot in a table of size ``2 ** bits`` using Fibonacci hashing."""
    return ((keys * _GOLDEN) >> (64 - bits)).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def word_hashes(words: TokenisedBatch) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
    lengths = words.ends - words.starts
    n_chunks = (lengths + 7) >> 3
    word_idx = ragged.parent_indices(n_chunks)
    first_chunks = ragged.lengths_to_bounds(n_chunks)[:-1]
    chunk_offsets = 8 * (np.arange(len(word_idx)) - first_chunks[word_idx])
    remaining_bytes = (lengths[word_idx] - chunk_offsets).view(np.uint64)
    chunks = read_uint64_at(words.data, words.starts[word_idx] + chunk_offsets) << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(_mix_hash(chunks + remaining_bytes * _GOLDEN), first_chunks)


def window_hashes(
    words: TokenisedBatch, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width up to ``max_width`` with the rolling hashes of the windows starting at each word.

    Windows that cross a text boundary are included; callers must filter them out.
    """
    hashes = windows = word_hashes(words)
    yield 1, windows
    for width in range(2, max_width + 1):
        windows = windows[:-1] * _GOLDEN + hashes[width - 1 :]
        yield width, windows


class Shingles(NamedTuple):
    """Each shingle's hash, first word index and word count, plus the bounds of each text's shingles."""

    hashes: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray


def shingles(words: TokenisedBatch, width: int) -> Shingles:
    """Return all ``width``-word shingles in each text. A shorter text with any words produces one shingle."""
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    first_words = ragged.concat_ranges(words.bounds[:-1], counts)
    bounds = ragged.lengths_to_bounds(counts)
    widths = np.repeat(np.minimum(n_words, width), counts)
    hashes = np.empty(len(first_words), np.uint64)
    for size, windows in window_hashes(words, width):
        width_mask = widths == size
        hashes[width_mask] = windows[first_words[width_mask]]
    return Shingles(hashes, first_words, widths, bounds)

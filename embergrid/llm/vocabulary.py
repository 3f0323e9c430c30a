"""A byte-level BPE vocabulary with rank-based batch encoding."""

import base64
import heapq
import os
from collections.abc import Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embergrid.llm import ragged
from embergrid.llm.pieces import SPLIT_PATTERN, split_pieces
from embergrid.llm.words import scatter

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pieces are bucketed by byte length into the narrowest matrix that fits.
MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
# Sentinel used both as the padding id and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max


class _PairTable:
    """An open-addressing hash table mapping a pair of adjacent token ids to the merged token's rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        keys = self._keys(left, right)
        self.bits = (4 * len(merges) + 1).bit_length()
        home_slots = scatter(keys, self.bits)
        order = np.argsort(home_slots)
        position = np.arange(len(merges))
        # Linear probing without wrap-around: use the home slot if free, else the slot after the previous key.
        slots = np.maximum.accumulate(home_slots[order] - position) + position
        self.keys = np.zeros(slots.max(initial=1 << self.bits) + 2, np.uint64)
        self.ranks = np.full(len(self.keys), _NO_RANK, np.int32)
        self.keys[slots], self.ranks[slots] = keys[order], merged[order]

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32 | right).view(np.uint64).ravel()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, in the same shape as the inputs."""
        keys = self._keys(left, right)
        slots = scatter(keys, self.bits)
        ranks = self.ranks[slots]
        probing = np.flatnonzero((ranks != _NO_RANK) & (self.keys[slots] != keys))
        while len(probing):
            slots[probing] += 1
            ranks[probing] = self.ranks[slots[probing]]
            probing = probing[
                (ranks[probing] != _NO_RANK)
                & (self.keys[slots[probing]] != keys[probing])
            ]
        return ranks.reshape(left.shape)


class Vocabulary:
    """BPE tokens indexed by rank. A token's rank is its id, and lower ranks are merged first.

    Uses about 7 MB for 50,000 tokens, regardless of corpus size.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.pattern = pattern
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairTable(ranks)

    def __len__(self) -> int:
        return len(self.tokens)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into flat token ids and per-text bounds. Pieces are deduplicated before merging."""
        pieces_per_text = split_pieces(pa.array(texts, pa.large_string()), self.pattern)
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.string()
        ).dictionary_encode()
        token_ids, starts, lengths = self._encode_pieces(
            pieces.dictionary.cast(pa.binary())
        )
        piece_idx = pieces.indices.to_numpy()
        text_bounds = ragged.lengths_to_bounds(lengths[piece_idx])[
            ragged.lengths_to_bounds(list(map(len, pieces_per_text)))
        ]
        return (
            token_ids[ragged.concat_ranges(starts[piece_idx], lengths[piece_idx])],
            text_bounds,
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat token ids of all pieces, with each piece's start offset and token count."""
        sizes = pc.binary_length(pieces).to_numpy()
        bounds = ragged.lengths_to_bounds(sizes)
        # Start with one id per byte. After merging, each piece's slice holds its token ids followed by padding.
        ids = self._byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]

        # A piece found in the vocabulary maps directly to that token, even if no merge sequence produces it.
        exact_match_ids = (
            pc.index_in(pieces, self.tokens).fill_null(_NO_RANK).to_numpy()
        )
        is_token = exact_match_ids != _NO_RANK
        ids[np.repeat(is_token, sizes)] = _NO_RANK
        ids[bounds[:-1][is_token]] = exact_match_ids[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(MATRIX_WIDTHS, sizes))
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = ragged.concat_ranges(bounds[rows], sizes[rows])
            data_mask = np.arange(width + 1) < sizes[rows, None]
            matrix = np.full(data_mask.shape, _NO_RANK, np.int32)
            matrix[data_mask] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[data_mask]
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            ids[bounds[row] : bounds[row + 1]] = self._merge_long(pieces[row].as_py())

        lengths = ragged.segment_sums(ids != _NO_RANK, bounds)
        return ids[ids != _NO_RANK], ragged.lengths_to_bounds(lengths)[:-1], lengths

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-rank pair in each row. Rows must end in padding.

        Each pass drops finished rows and compacts the rest, so the matrix shrinks in both
        dimensions. Only the two pairs adjacent to a merge are looked up again.
        """
        result, original_rows = np.full_like(ids, _NO_RANK), np.arange(len(ids))
        ranks = self._pairs.look_up(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            active = merged != _NO_RANK
            result[original_rows[~active], : ids.shape[1]] = ids[~active]
            ids, ranks, original_rows, merge_pos, merged = (
                array[active]
                for array in (ids, ranks, original_rows, merge_pos, merged)
            )

            shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
            ids, ranks = (
                np.where(shift_mask, array[:, 1:], array[:, :-1])
                for array in (ids, ranks)
            )
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos] = self._pairs.look_up(
                merged, ids[rows, merge_pos + 1]
            )
            # For a merge in the first column this wraps around to the padding, which never merges.
            ranks[rows, merge_pos - 1] = self._pairs.look_up(
                ids[rows, merge_pos - 1], merged
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece using a heap, avoiding the quadratic cost of one pass per merge."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] if end else _NO_RANK
            for start, end in enumerate(ends)
        ]


def spell(tokens: pa.Array, ids: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Decode each list of token ids to bytes."""
    return pc.binary_join(ragged.to_arrow(tokens.take(ids), bounds), b"")


@cache
def read_ranks(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a local ``.tiktoken`` file with one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Vocabulary(ranks, pattern)


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )

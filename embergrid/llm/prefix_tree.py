"""Jaccard similarity join of two bounded blocks of sets, using a prefix tree.

Sets are ascending arrays of ranks in one global order. One block is indexed in a tree, where sets
with a common prefix share a path. All sets in the other block probe the tree together, so the overlap
with a shared path is computed once and reused for every set below it. A probe is pruned from a subtree
as soon as matching all remaining elements could not reach the similarity threshold.
"""

from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from embergrid.llm import ragged


class Node(NamedTuple):
    """A run of ranks shared by all sets in a subtree, with the bounds used to prune that subtree."""

    label: np.ndarray
    ending: list[int]
    most_left: int
    least_size: int
    children: list


def build_tree(sets: list[np.ndarray], sizes: np.ndarray) -> list[Node]:
    """Build a path-compressed prefix tree of non-empty ``sets`` and return its top-level nodes."""
    roots = []
    stack = [
        (
            roots,
            sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()),
            0,
        )
    ]
    while stack:
        siblings, members, depth = stack.pop()
        for _, branch in groupby(members, lambda i: sets[i][depth]):
            branch = list(branch)
            # The sets are sorted, so the common prefix of the first and last is common to all of them.
            first, last = sets[branch[0]], sets[branch[-1]]
            min_length = min(len(first), len(last))
            mismatches = np.flatnonzero(
                first[depth:min_length] != last[depth:min_length]
            )
            end = depth + mismatches[0] if len(mismatches) else min_length
            node = Node(
                label=first[depth:end],
                ending=[i for i in branch if len(sets[i]) == end],
                most_left=max(len(sets[i]) for i in branch) - end,
                least_size=sizes[branch].min(),
                children=[],
            )
            siblings.append(node)
            stack.append((node.children, branch[len(node.ending) :], end))
    return roots


def _to_bitmap(ranks: np.ndarray, n_words: int) -> np.ndarray:
    flags = np.zeros(64 * n_words, bool)
    flags[ranks] = True
    return np.packbits(flags, bitorder="little").view("<u8")


def find_similar_sets(
    stored: list[np.ndarray],
    stored_sizes: np.ndarray,
    probes: list[np.ndarray],
    probe_sizes: np.ndarray,
    threshold_percent: int,
) -> np.ndarray:
    """Return a boolean (stored, probe) matrix of pairs with Jaccard similarity of at least ``threshold_percent``.

    A set's size may exceed its array length, because elements unique to that set may be omitted.
    """

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= threshold_percent * (total_size - overlap)

    n_words = max(int(ranks[-1]) for ranks in (*stored, *probes)) // 64 + 1
    probe_bitmaps = np.array([_to_bitmap(ranks, n_words) for ranks in probes])
    cumulative_counts = np.bitwise_count(probe_bitmaps).cumsum(axis=1, dtype=np.int64)
    counts_after_word = cumulative_counts[:, -1:] - cumulative_counts

    matches = np.zeros((len(stored), len(probes)), bool)
    stack = [
        (node, np.arange(len(probes)), 0) for node in build_tree(stored, stored_sizes)
    ]
    while stack:
        node, active, overlap = stack.pop()
        first_word, (last_word, last_bit) = int(node.label[0]) // 64, divmod(
            int(node.label[-1]), 64
        )
        window = probe_bitmaps[active, first_word : last_word + 1]
        label_bitmap = _to_bitmap(node.label - 64 * first_word, window.shape[1])
        overlap = overlap + np.bitwise_count(window & label_bitmap).sum(
            axis=1, dtype=np.int64
        )
        for set_index in node.ending:
            matches[set_index, active] = meets_threshold(
                overlap, probe_sizes[active] + stored_sizes[set_index]
            )
        if node.children:
            remaining = counts_after_word[active, last_word] + np.bitwise_count(
                window[:, -1] >> last_bit >> 1
            )
            can_match = meets_threshold(
                overlap + np.minimum(remaining, node.most_left),
                probe_sizes[active] + node.least_size,
            )
            if can_match.any():
                active, overlap = active[can_match], overlap[can_match]
                stack.extend((child, active, overlap) for child in node.children)
    return matches


def join_blocks(threshold_percent: int, table: pa.Table) -> pa.Table:
    """Join the ``stored`` sets with the remaining sets, or self-join them if all sets are stored.

    Matches are aggregated rather than returned as pairs. Each matched ``set_id`` gets ``anchor``, the
    smallest id in its connected component within these blocks, and ``n_links``, its matching document count.
    """
    set_ids, sizes, doc_counts, is_stored = (
        table[name].to_numpy() for name in ("set_id", "n_shingles", "copies", "stored")
    )
    sets = _rank_encode_sets(table)
    stored = np.flatnonzero(is_stored)
    probes = stored if is_stored.all() else np.flatnonzero(~is_stored)
    adjacency = np.zeros((len(table), len(table)), bool)
    adjacency[np.ix_(stored, probes)] = find_similar_sets(
        [sets[i] for i in stored],
        sizes[stored],
        [sets[i] for i in probes],
        sizes[probes],
        threshold_percent,
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    component_ids = set_ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(set_ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            component_ids[frontier], unvisited[frontier] = set_ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    n_links = adjacency @ doc_counts
    return pa.table(
        {"set_id": set_ids, "anchor": component_ids, "n_links": n_links}
    ).filter(n_links > 0)


def _rank_encode_sets(table: pa.Table) -> list[np.ndarray]:
    """Encode each set's shingles as dense ranks that preserve their global order."""
    shingles, offsets = ragged.from_arrow(table["shingles"].combine_chunks())
    frequencies = table["frequencies"].combine_chunks().flatten().to_numpy()
    _, first_indices, inverse = np.unique(
        shingles.to_numpy(), return_index=True, return_inverse=True
    )
    ranks = np.empty(len(first_indices), np.int64)
    ranks[np.argsort(frequencies[first_indices], kind="stable")] = np.arange(
        len(first_indices)
    )
    return np.split(ranks[inverse], offsets[1:-1])

"""Graph kernels that run on a single map tile. Cells are integer IDs; ``offsets`` define adjacency."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

UNREACHED = np.iinfo(np.int32).max


def _neighbour_rows(cells: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return each neighbour's row index in sorted ``cells``, or the cell's own index if the neighbour is missing."""
    neighbour_ids = cells[:, None] + np.asarray(offsets)
    indices = np.minimum(np.searchsorted(cells, neighbour_ids), len(cells) - 1)
    return np.where(
        cells[indices] == neighbour_ids, indices, np.arange(len(cells))[:, None]
    )


def label_local_components(tile: pd.DataFrame, offsets: Sequence[int]) -> pd.DataFrame:
    """Add ``patch``, the minimum cell ID in each cell's connected component within the tile."""
    tile = tile.sort_values("cell")
    cells = tile["cell"].to_numpy()
    root = np.arange(len(cells))
    src = np.repeat(root, len(offsets))
    dst = _neighbour_rows(cells, offsets).ravel()
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        src, dst = root[src], root[dst]
    return tile.assign(patch=cells[root])


def relax_distances(tile: pd.DataFrame, offsets: Sequence[int]) -> pd.DataFrame:
    """Relax ``steps`` to the shortest distances within the tile and flag updated cells as ``improved``."""
    tile = tile.sort_values("cell")
    neighbours = _neighbour_rows(tile["cell"].to_numpy(), offsets)
    distances = tile["steps"].to_numpy(copy=True)
    frontier = np.flatnonzero(distances != UNREACHED)
    while frontier.size:
        targets = neighbours[frontier].ravel()
        candidate_distances = np.repeat(distances[frontier] + 1, len(offsets))
        is_shorter = candidate_distances < distances[targets]
        np.minimum.at(distances, targets[is_shorter], candidate_distances[is_shorter])
        frontier = np.unique(targets[is_shorter])
    return tile.assign(improved=distances < tile["steps"], steps=distances)

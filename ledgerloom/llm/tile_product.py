"""Find similar row pairs from the sparse product of two strips of an incidence matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import sizes_to_offsets, offsets_to_run_ids

_PANEL_COLUMNS = 512


class _Entries(NamedTuple):
    height: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def link_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return each matched ``row`` with its match count (``links``) and in-tile component ``root``."""
    block, left_strip, right_strip = (
        tile[n][0].as_py() for n in ("block", "first_strip", "second_strip")
    )
    tile = tile.sort_by("row")
    row_ids, sizes, copies, strips = (
        tile[name].to_numpy() for name in ("row", "n_shingles", "copies", "strip")
    )
    left_idx = np.flatnonzero(strips == left_strip)
    right_idx = np.flatnonzero(strips == right_strip)
    left = tile.take(left_idx)
    right = tile.take(right_idx)

    overlap = _product(
        _entries(left["columns"], left["weights"]), _entries(right["columns"])
    )
    is_match = (100 + threshold_pct) * overlap >= threshold_pct * (
        sizes[left_idx, None] + sizes[right_idx]
    )
    if is_match.any():
        is_match &= _is_owning_block(block, left, right)
    src, dst = np.nonzero(
        np.triu(is_match, 1) if left_strip == right_strip else is_match
    )
    src, dst = left_idx[src], right_idx[dst]

    links = np.bincount(src, copies[dst], len(row_ids)) + np.bincount(
        dst, copies[src], len(row_ids)
    )
    result = {
        "row": row_ids,
        "root": row_ids[_roots(len(row_ids), src, dst)],
        "links": links.astype(np.int64),
    }
    return pa.table({name: values[links > 0] for name, values in result.items()})


def _is_owning_block(block: int, left: pa.Table, right: pa.Table) -> np.ndarray:
    """Check, per pair, whether this is the first shared block that is in either row's ``homes``."""

    def is_home_block(side: pa.Table) -> np.ndarray:
        homes = _entries(side["homes"])
        return np.bincount(homes.row[homes.column == block], minlength=homes.height) > 0

    def shares_earlier_block(index_side: pa.Table, probe_side: pa.Table) -> np.ndarray:
        return (
            _product(
                _entries(index_side["homes"], below=block),
                _entries(probe_side["pivots"]),
            )
            > 0
        )

    already_paired = (
        shares_earlier_block(left, right) | shares_earlier_block(right, left).T
    )
    return (is_home_block(left)[:, None] | is_home_block(right)) & ~already_paired


def _entries(
    columns: pa.ChunkedArray,
    values: pa.ChunkedArray | None = None,
    below: int | None = None,
) -> _Entries:
    lists = columns.combine_chunks()
    row = offsets_to_run_ids(sizes_to_offsets(np.diff(lists.offsets)))
    column = lists.flatten().to_numpy()
    value = (
        np.ones(len(row))
        if values is None
        else values.combine_chunks().flatten().to_numpy()
    )
    mask = slice(None) if below is None else column < below
    return _Entries(len(lists), row[mask], column[mask], value[mask])


def _product(left: _Entries, right: _Entries) -> np.ndarray:
    """Compute ``left @ right.T``, accumulating over panels of their shared columns.

    Only rows with entries in a panel are converted to dense form.
    """
    result = np.zeros((left.height, right.height))
    shared_cols = np.intersect1d(left.column, right.column)
    if len(shared_cols):
        for (rows_a, dense_a), (rows_b, dense_b) in zip(
            _panels(left, shared_cols), _panels(right, shared_cols)
        ):
            result[np.ix_(rows_a, rows_b)] += dense_a @ dense_b.T
    return result


def _panels(entries: _Entries, columns: np.ndarray):
    col_idx = columns.searchsorted(entries.column)
    entry_idx = np.flatnonzero(columns.take(col_idx, mode="clip") == entries.column)
    entry_idx = entry_idx[np.argsort(col_idx[entry_idx])]
    splits = col_idx[entry_idx].searchsorted(
        range(_PANEL_COLUMNS, len(columns), _PANEL_COLUMNS)
    )
    for panel in np.split(entry_idx, splits):
        rows, row_idx = np.unique(entries.row[panel], return_inverse=True)
        dense = np.zeros((len(rows), min(len(columns), _PANEL_COLUMNS)))
        dense[row_idx, col_idx[panel] % _PANEL_COLUMNS] = entries.value[panel]
        yield rows, dense


def _roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find the smallest node in each node's connected component by hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root

"""Multikey quicksort of byte strings, vectorized over all active partitions at each level."""

import numpy as np

from driftwatch.llm.arrays import lengths_to_offsets, segment_ids


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a byte matrix's rows and the bounds of each run of equal rows.

    Each partition is split three ways around a random pivot on one 8-byte digit. Only rows equal
    to the pivot advance to the next digit, so a shared prefix is never compared twice.
    """
    num_rows = len(strings)
    padded = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    digits = padded.view(">u8").byteswap(inplace=True).view("<u8")
    rng = np.random.default_rng(0)
    order = np.arange(num_rows)
    is_boundary = np.arange(num_rows + 1) == num_rows
    positions = np.arange(num_rows)
    sizes = np.array([num_rows])
    depths = np.array([0])
    while len(positions):
        rows = order[positions]
        partition = segment_ids(sizes)
        digit = digits[rows, depths[partition]]
        pivot = digit[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][partition]
        subpartition = 3 * partition + (digit >= pivot) + (digit > pivot)
        order[positions] = rows[np.argsort(subpartition, kind="stable")]
        sizes = np.bincount(subpartition, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_boundary[positions[lengths_to_offsets(sizes)[:-1][sizes > 0]]] = True
        is_active = (sizes > 1) & (depths < digits.shape[1])
        positions = positions[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]
        depths = depths[is_active]
    return order, np.flatnonzero(is_boundary)

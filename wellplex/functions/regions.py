"""Connected regions of binary masks, in NumPy.

Used inside Arrow-batched Spark tasks on one crop or one site plane at a
time. Labelling uses min-label propagation with pointer jumping, so the
number of NumPy passes grows with the logarithm of a region's extent rather
than with its pixel count.
"""

from __future__ import annotations

import numpy as np

_OFFSETS_8 = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]
_OFFSETS_4 = [(-1, 0), (0, -1), (0, 1), (1, 0)]


def label(mask: np.ndarray, connectivity: int = 8) -> tuple[np.ndarray, int]:
    """Label the connected regions of a 2-D boolean mask.

    Returns ``(labels, n)``: labels are 1..n in raster order of each
    region's first pixel, 0 for background.
    """
    mask = np.asarray(mask, dtype=bool)
    h, w = mask.shape
    if not mask.any():
        return np.zeros((h, w), dtype=np.int32), 0
    offsets = _OFFSETS_8 if connectivity == 8 else _OFFSETS_4
    big = h * w
    flat_idx = np.arange(h * w, dtype=np.int64).reshape(h, w)
    lab = np.where(mask, flat_idx, big)
    fg = np.flatnonzero(mask)
    while True:
        padded = np.pad(lab, 1, constant_values=big)
        best = lab.copy()
        for dy, dx in offsets:
            np.minimum(best, padded[1 + dy : 1 + dy + h, 1 + dx : 1 + dx + w], out=best)
        best = np.where(mask, best, big)
        flat = lab.ravel().copy()
        b = best.ravel()
        # hook each pixel's current root onto the smallest neighbouring label
        np.minimum.at(flat, flat[fg], b[fg])
        np.minimum.at(flat, fg, b[fg])
        # pointer jumping until every pixel points at a root
        while True:
            nxt = flat[flat[fg]]
            if np.array_equal(nxt, flat[fg]):
                break
            flat[fg] = nxt
        new = flat.reshape(h, w)
        if np.array_equal(new, lab):
            break
        lab = new
    roots = lab[mask]
    uniq, first = np.unique(roots, return_index=True)
    order = np.argsort(first)
    remap = np.empty(len(uniq), dtype=np.int32)
    remap[order] = np.arange(1, len(uniq) + 1, dtype=np.int32)
    out = np.zeros((h, w), dtype=np.int32)
    out[mask] = remap[np.searchsorted(uniq, roots)]
    return out, len(uniq)


def region_areas(mask: np.ndarray, connectivity: int = 8) -> np.ndarray:
    """Pixel counts of the connected regions of a mask, in label order."""
    lab, n = label(mask, connectivity)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    return np.bincount(lab.ravel(), minlength=n + 1)[1:].astype(np.int64)


def largest_region_area(mask: np.ndarray, connectivity: int = 8) -> int:
    """Pixel count of the largest connected region; 0 for an empty mask."""
    areas = region_areas(mask, connectivity)
    return int(areas.max()) if len(areas) else 0

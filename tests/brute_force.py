"""Brute-force reference implementations of metrics on in-memory lists."""

import numpy as np


def auc(labels, scores) -> float | None:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def scaled_wasserstein(reference, current) -> float:
    """Return the area between two empirical CDFs, divided by the reference standard deviation."""
    reference, current = (
        np.sort(np.asarray(sample, dtype=float)) for sample in (reference, current)
    )
    points = np.union1d(reference, current)
    cdfs = [
        sample.searchsorted(points[:-1], "right") / len(sample)
        for sample in (reference, current)
    ]
    return float(
        np.abs(cdfs[0] - cdfs[1]) @ np.diff(points) / max(reference.std(), 0.001)
    )

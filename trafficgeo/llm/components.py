"""Fewer links with the same connected components."""

from __future__ import annotations

import numpy as np

def spanning_links(p: np.ndarray, q: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ``ids`` as the links between positions ``p`` and ``q`` do, at most one per id."""
    labels = np.arange(len(ids))
    while True:
        low = np.minimum(labels[p], labels[q])
        if (labels[p] == low).all() and (labels[q] == low).all():
            break
        # the labels themselves move too, so that chains shorten quickly
        for side in (p, q, labels[p], labels[q]):
            np.minimum.at(labels, side, low)
        labels = labels[labels]
    moved = np.flatnonzero(labels != np.arange(len(ids)))
    return ids[moved], ids[labels[moved]]

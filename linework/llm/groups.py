"""Join linked rows of one task into groups."""

from __future__ import annotations

import numpy as np


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Group labels after linking positions ``left[i]`` and ``right[i]``.

    ``labels[i]`` is the smallest position in the group of position i, before
    and after.  Start with ``np.arange(n)``.
    """
    labels = labels.copy()
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]

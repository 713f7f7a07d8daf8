"""Links between the members of one block of rows, kept as one label per member."""

from __future__ import annotations

import numpy as np


def merge_linked(labels: np.ndarray, linked: np.ndarray) -> None:
    """Give all members that a row of ``linked`` joins the smallest of their labels, in place.

    ``labels`` starts as ``arange(n)``; ``linked`` is a boolean matrix of some members against
    all n, each linked with itself too. However many pairs are linked, n labels are all that is
    kept of them.
    """
    for row in np.flatnonzero(linked.sum(axis=1) > 1):
        group = labels[linked[row]]
        least = group.min()
        if (group != least).any():
            joined = np.zeros(len(labels), dtype=bool)
            joined[group] = True
            labels[joined[labels]] = least

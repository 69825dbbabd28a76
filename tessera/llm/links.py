"""Summing up the links that a task finds between two blocks of rows."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd


def linked(first: pd.DataFrame, second: pd.DataFrame | None, met: Iterable[np.ndarray]) -> pd.DataFrame:
    """``name, links, leader`` of each row with a link.

    ``first`` and ``second`` have ``name`` and ``copies``; without ``second``, ``first`` was compared with
    itself. ``met`` yields for each row of ``first`` which rows of the other side it links with. ``links``
    counts the copies of those; ``leader`` is one row of each connected part.
    """
    names, copies = first["name"].to_numpy(), first["copies"].to_numpy()
    shift = 0 if second is None else len(first)
    weights = copies if second is None else second["copies"].to_numpy()
    if second is not None:
        names = np.concatenate([names, second["name"].to_numpy()])
    links, leader = np.zeros(len(names), np.int64), list(range(len(names)))

    def top(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i, own in enumerate(met):
        if second is None:
            own[i] = False
        else:
            links[shift:][own] += copies[i]
        links[i] += weights[own].sum()
        for j in np.flatnonzero(own) + shift:
            leader[top(j)] = top(i)
    rows = [(names[i], int(n), names[top(i)]) for i, n in enumerate(links) if n]
    return pd.DataFrame(rows, columns=["name", "links", "leader"])

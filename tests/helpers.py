"""Small helpers shared by the tests."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def bag(rows) -> Counter:
    """Order-insensitive multiset of row tuples."""
    return Counter(tuple(r) for r in rows)


def folders(data_root: str) -> list[str]:
    """The small folders to check against: sf0.001 and, when present, the odd-rows copy."""
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out

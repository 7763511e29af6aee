"""Window specifications shared by the per-series operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec


def ordered(keys: Sequence[str], ts: str = "ts") -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(ts)


def last_n(keys: Sequence[str], n: int, ts: str = "ts") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it (rows, not days)."""
    if n < 1:
        raise ValueError(f"window length must be at least 1, got {n}")
    return ordered(keys, ts).rowsBetween(-(n - 1), 0)


def so_far(keys: Sequence[str], ts: str = "ts") -> WindowSpec:
    """All rows up to and including the current one."""
    return ordered(keys, ts).rowsBetween(Window.unboundedPreceding, 0)


def whole(keys: Sequence[str], ts: str = "ts") -> WindowSpec:
    """Every row of the series; evaluated once per partition."""
    return ordered(keys, ts).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

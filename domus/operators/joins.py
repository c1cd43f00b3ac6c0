"""Joins whose small side is broadcast only after its size has been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every task; beyond it the join is sort-merged.
BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counted where they are."""
    return df.count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``big`` joined to ``small``, broadcasting ``small`` when its counted size allows.

    Broadcasting streams the big table through the join without shuffling it;
    a small side that turns out large falls back to the planner's sort-merge join.
    ``how`` must keep ``big`` as the preserved or streamed side (inner, left,
    left_semi, left_anti).
    """
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on, how)

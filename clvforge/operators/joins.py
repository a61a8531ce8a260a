"""Joins against small dimension tables with a checked size.

A broadcast hint ships the whole side to every executor, so it is only safe
when that side's size is known to stay small. ``join_small`` counts at most
``max_rows + 1`` rows of the small side first: within the bound the side is
broadcast (no shuffle of the large side), beyond it the hint is dropped and
the planner picks a shuffle join, which adaptive execution may still turn
into a broadcast from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast without asking the planner.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``large.join(small, on, how)``, broadcasting ``small`` only when it has
    at most ``max_rows`` rows."""
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return large.join(side, on, how)

"""Broadcasts behind a check of size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_few(stored: DataFrame, rows: int = 1_000_000, weight: str = "1") -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows``; otherwise Spark plans the join.

    ``weight`` is an expression for how many rows a row counts as, for rows that hold arrays.
    """
    return F.broadcast(stored) if (stored.selectExpr(f"sum({weight})").first()[0] or 0) <= rows else stored

"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when the optimizer's size estimate for it
# is below this many bytes; larger sides take a shuffle join.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame (from file sizes and
    row statistics; runs no job)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def lookup(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a lookup side for broadcast when its estimated size is under
    ``limit``; otherwise leave the strategy to the planner (and adaptive
    execution, which still broadcasts it if it turns out small)."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df

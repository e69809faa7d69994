"""Join helpers that decide broadcasting from a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Above this many rows a lookup side is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def is_small(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``side`` has at most ``max_rows`` rows and so may be broadcast.

    The rows are counted first (one cheap job over a lookup-sized input), so
    the build side of the join is fixed by a checked size rather than by
    estimates.
    """
    return side.limit(max_rows + 1).count() <= max_rows

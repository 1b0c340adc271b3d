"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may have and still be broadcast: about as many bytes as Spark broadcasts by itself.
# The side passes through Spark's driver for every join, so a larger bound lets that grow with the data.
BROADCAST_MAX_ROWS = 100_000

# Decisions already taken for a DataFrame object, so a dimension that several joins
# of one query read is counted once.
_CHECKED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``small`` only when it has at most ``max_rows`` rows.

    The side is persisted and counted first, so the broadcast reuses the counted
    result; beyond the bound the join is left to a shuffle (and AQE).
    """
    known = _CHECKED.get(small)
    if known is not None:
        return known
    small = small.persist()
    result = F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small
    _CHECKED[small] = result
    return result

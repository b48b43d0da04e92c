"""Joins against small dimension tables.

A broadcast join ships the whole small side to every executor and leaves the large side where it
is, which is what a join against a list of channels or partitions wants. The size of such a list
is a property of the deployment, not of this code, so it is checked before broadcasting: above
the bound the join is left to the planner, which shuffles both sides by the key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be broadcast: a few megabytes of short keys.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever the table's size.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim

"""The head of a table of counts: the most frequent rows, as many as a broadcast may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 16


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` (with a count ``n`` above 0) in its highest levels, ``limit`` at most.

    Counts are grouped in levels, ``LEVELS`` to each doubling, and only whole levels are taken. So
    one pass over small groups finds the head, and no task or driver sees more rows than it has.
    """
    level = F.floor(F.log2("n") * LEVELS)
    least, total = None, 0
    for own, size in sorted(counts.groupBy(level).count().collect(), reverse=True):
        total += size
        if total > limit:
            break
        least = own
    return counts.where(level >= F.lit(least).cast("long"))

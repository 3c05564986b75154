"""A join that no frequent key can hold up.

The right table says how often each of its keys is used on the left.  The most
used keys, at most :data:`MOST`, are broadcast.  The rows of all other keys are
shuffled; none of those keys is in more than two of :data:`MOST` left rows, so
none can fill a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The broadcast part never has more rows than this, whatever the size of the tables.
MOST = 250_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, uses: str = "uses", most: int = MOST) -> DataFrame:
    """``rows`` joined to ``table`` on ``key`` (inner join); ``table`` has each key once.

    ``uses`` is a column of ``table``, about how many of the rows have the key.
    It decides where a key is joined, never whether.  It is not in the result.
    Both tables are read twice, so they should be stored ones.
    """
    # Digits of the number of uses in base 2: one row for each, few enough to look at here.
    digits = F.length(F.bin(F.coalesce(F.col(uses), F.lit(0))))
    least, taken = 0, 0
    for size, keys in sorted(table.groupBy(digits).count().collect(), reverse=True):
        taken += keys
        if taken > most:
            least = size + 1
            break
    frequent = table.where(digits >= least).drop(uses)
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(table.where(digits < least).drop(uses).hint("shuffle_hash"), key)
    return rows.join(F.broadcast(frequent), key).unionByName(rest)

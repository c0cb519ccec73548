"""The first-load rule of the raw tables.

The raw tables are append-only and insert a row only when its id is new, so
for each key they keep exactly the rows of the earliest landing that held the
key: repeats inside that landing stay, later landings of the key, including
corrections, never arrive. Replaying every landing in order therefore gives
the same rows as one pass that keeps, per key, the rows with the minimum
landing time. That pass is a window aggregate partitioned by the key, so it
needs no ordering and no driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first_landing(df: DataFrame, key: list, at: str = "landed_at") -> DataFrame:
    """Rows whose landing time is the earliest among rows with the same key.

    ``key`` columns must not be NULL; callers drop keyless rows first.
    """
    first_at = F.min(at).over(Window.partitionBy(*key))
    return (
        df.withColumn("_first_landed_at", first_at)
        .where(F.col(at) == F.col("_first_landed_at"))
        .drop("_first_landed_at")
    )

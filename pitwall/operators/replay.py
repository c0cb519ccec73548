"""Loading every landing of a season in turn, computed in one pass.

A season load runs once per landing time t of the season, in ascending t.
Each load reads, for every race of the season, its latest file landed at or
before t, and inserts the rows whose id is not yet stored (rows without an id
always go in). Starting from an empty table, the rows this sequence inserts
have a closed form:

* a row with an id is inserted once, by the load at its key's first landing
  time, together with the repeats of that landing, and never again;
* a row without an id is inserted by every load that reads its file, that is
  by each load time from its file's landing up to (not including) the race's
  next landing, each copy stamped with that load's time.

So the whole replay is the first-load rule plus an expansion of keyless rows
over a catalog of landing times, all of it joins, windows and aggregates over
files rather than a loop of jobs. Windows run per key, per race and per
season's landing-time catalog (one row per landing time, not per lap).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.first_load import keep_first_landing


def landed_files(rows: DataFrame, has_key: Column) -> DataFrame:
    """One row per landed file (race, landing time) with its count of keyless rows."""
    return rows.groupBy("year", "event_id", "landed_at").agg(F.count_if(~has_key).alias("keyless"))


def _offsets(counts: DataFrame, group: list[str], order: str) -> DataFrame:
    """Running total of ``n`` before each row, within ``group`` ordered by ``order``."""
    before = F.sum("n").over(Window.partitionBy(*group).orderBy(order)
                             .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("offset", F.coalesce(before, F.lit(0)))


def load_catalog(files: DataFrame) -> DataFrame:
    """Distinct landing times of each season with their order: (year, load_no, load_at).

    The rank is built in three levels so that no window holds more than a
    bounded list, however many files a season or a bulk backfill lands: the
    hours of a season (at most 8,784), the seconds of an hour (at most 3,600),
    and the landing times within one second. Counts per hour and per second
    give each bucket's offset; times are numbered within their second.
    """
    times = files.select("year", F.col("landed_at").alias("load_at")).distinct().withColumns({
        "hour": F.date_trunc("hour", F.col("load_at")),
        "second": F.date_trunc("second", F.col("load_at")),
    })
    per_second = times.groupBy("year", "hour", "second").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_second.groupBy("year", "hour").agg(F.sum("n").alias("n"))
    hour_offset = _offsets(per_hour, ["year"], "hour").select("year", "hour", F.col("offset").alias("h_off"))
    second_offset = _offsets(per_second, ["year", "hour"], "second").select(
        "year", "hour", "second", F.col("offset").alias("s_off"))
    within = F.row_number().over(Window.partitionBy("year", "second").orderBy("load_at")) - 1
    return (
        times.join(second_offset, ["year", "hour", "second"]).join(hour_offset, ["year", "hour"])
        .select("year", "load_at", (F.col("h_off") + F.col("s_off") + within).alias("load_no"))
    )


def file_spans(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each landed file holding keyless rows, the load numbers that read
    it: from its own landing up to the race's next landing."""
    nxt = F.lead("landed_at").over(Window.partitionBy("year", "event_id").orderBy("landed_at"))
    spans = files.withColumn("next_at", nxt).where(F.col("keyless") > 0)
    loads_per_year = catalog.groupBy("year").agg(F.count(F.lit(1)).alias("n_loads"))
    start = catalog.select("year", F.col("load_at").alias("landed_at"), F.col("load_no").alias("first_no"))
    stop = catalog.select("year", F.col("load_at").alias("next_at"), F.col("load_no").alias("next_no"))
    return (
        spans.join(start, ["year", "landed_at"])
        .join(stop, ["year", "next_at"], "left")
        .join(loads_per_year, "year")
        .select("year", "event_id", "landed_at", "first_no",
                (F.coalesce(F.col("next_no"), F.col("n_loads")) - 1).alias("last_no"))
    )


def loads_in_turn(rows: DataFrame, files: DataFrame, has_key: Column, key: list, add_id: Callable[[DataFrame], DataFrame],
                  columns: list[str], loaded: DataFrame | None = None) -> DataFrame:
    """Rows that loading each landing time in turn inserts into an empty table.

    ``rows`` are conformed landed rows with ``year``, ``event_id`` and
    ``landed_at``, ``files`` their stored ``landed_files``; ``has_key`` tells rows with a key from keyless ones, ``key``
    are the columns whose equality defines equal ids, and ``add_id`` adds the
    id column (NULL for keyless rows). Returns ``columns`` with ``loaded_at``
    set to the time of the load that inserted the row. Ids are added after the
    first-load window; everything but that window runs over the file
    catalogue, one row per landed file.

    ``loaded`` lists the files (year, event_id, landed_at) that earlier loads
    have read. A copy of a keyless row is left out if both its file and the
    time of its load are among them; rows with a key are always returned, as
    their ids tell which are new, however late a file becomes visible.
    """
    keyed = rows.where(has_key)
    first = add_id(keep_first_landing(keyed, key)).withColumn("loaded_at", F.col("landed_at"))

    if files.where("keyless > 0").isEmpty():
        return first.select(*columns)
    # Four joins use the ranked times; stored, they are ranked once.
    catalog = load_catalog(files).checkpoint()
    spans = file_spans(files, catalog)
    keyless = add_id(rows.where(~has_key))
    expanded = (
        keyless.join(spans, ["year", "event_id", "landed_at"])
        .withColumn("load_no", F.explode(F.sequence("first_no", "last_no")))
        .join(catalog, ["year", "load_no"])
        .withColumn("loaded_at", F.col("load_at"))
    )
    if loaded is not None:
        times = loaded.select("year", F.col("landed_at").alias("load_at")).distinct().withColumn("old_time", F.lit(True))
        read = loaded.select("year", "event_id", "landed_at").distinct().withColumn("old_file", F.lit(True))
        expanded = (expanded.join(times, ["year", "load_at"], "left").join(read, ["year", "event_id", "landed_at"], "left")
                    .where("old_time IS NULL OR old_file IS NULL"))
    return first.select(*columns).unionByName(expanded.select(*columns))

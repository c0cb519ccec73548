"""Streaming ingestion against SQL, and idempotent re-delivery of a batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitwall import sql
from pitwall.plans.loads import LAP_KEY, keyed_laps, merge_season
from pitwall.schemas import CONFORMED_LAP_FIELDS
from pitwall.sources.landing import landed_laps
from pitwall.sources.raw_tables import lap_table
from pitwall.sources.storage import fresh_dir
from pitwall.streaming import ingest
from pitwall.streaming.ingest import merge_arrivals
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,name", [
    (ingest.stream_landed_laps, "streamed_laps"),
    (ingest.stream_landed_results, "streamed_results"),
])
def test_stream_matches_sql(spark, data_root, where, job, name):
    landing = os.path.join(data_root, where)
    assert_same_rows(rows_of_spark(job(spark, landing)), rows_of_duck(duck(landing), sql.statement(name)))


def test_redelivered_batch_is_applied_once(spark, small_dir):
    table = lap_table(spark, f"{fresh_dir(spark, 'redeliver')}/laps_raw").ensure()
    batch = keyed_laps(landed_laps(spark, small_dir))
    merge_arrivals(table, batch, LAP_KEY, "stream#1")
    once = table.read().count()
    merge_arrivals(table, batch, LAP_KEY, "stream#1")
    assert table.read().count() == once
    # A later batch with the same rows adds only the keyless rows again.
    merge_arrivals(table, batch, LAP_KEY, "stream#2")
    keyless = batch.where("LapNumber IS NULL").count()
    assert table.read().count() == once + keyless


def test_restarted_stream_repeats_nothing(spark, small_dir):
    from pitwall.plans.loads import LAP_KEY
    from pitwall.schemas import LANDED_LAP_SCHEMA
    target = fresh_dir(spark, "stream-restart")
    table = lap_table(spark, f"{target}/laps_raw").ensure()
    args = (spark, f"{small_dir}/lap_timing.parquet", LANDED_LAP_SCHEMA, ingest._lap_rows, table, LAP_KEY, f"{target}/_checkpoint")
    ingest.ingest_stream(*args)
    first = table.read().count()
    ingest.ingest_stream(*args)
    assert table.read().count() == first > 0


def test_folder_of_part_files_is_streamed_whole(spark, small_dir):
    landing = fresh_dir(spark, "parts")
    spark.read.parquet(f"{small_dir}/lap_timing.parquet").repartition(3).write.parquet(f"{landing}/lap_timing.parquet")
    whole = ingest.stream_landed_laps(spark, small_dir).count()
    assert ingest.stream_landed_laps(spark, landing).count() == whole > 0


def test_stream_adds_to_a_table_that_a_load_has_filled(spark, small_dir):
    target = fresh_dir(spark, "mixed-loads")
    table = lap_table(spark, f"{target}/laps_raw").ensure()
    laps = keyed_laps(landed_laps(spark, small_dir)).where("LapNumber IS NOT NULL")
    first, second = [r[0] for r in laps.select("year").distinct().orderBy("year").limit(2).collect()]
    merge_season(table, laps, LAP_KEY, first)
    before = table.read().count()
    merge_arrivals(table, laps.where(f"year = {second}"), LAP_KEY, "stream#0")
    added = table.read().where(f"year = {second}").count()
    assert added > 0 and table.read().count() == before + added


def test_only_races_that_landed_again_are_compared(spark, monkeypatch):
    early, late = dt.datetime(2023, 4, 1), dt.datetime(2023, 4, 2)
    # Made-up laps: race 2 landed twice; there are repeats and laps without a car, a number or a landing time.
    laps = spark.createDataFrame(
        [(2023, 1, "1", 1, early), (2023, 1, "1", 1, early), (2023, 1, None, 1, early), (2023, 1, "1", None, early),
         (2023, 2, "1", 1, early), (2023, 2, "1", 1, late), (2023, 2, "1", 2, late), (2023, 2, None, None, early),
         (2023, 2, None, None, late), (2023, 3, "1", 1, None)],
        "year long, event_id long, DriverNumber string, LapNumber long, landed_at timestamp")
    laps = keyed_laps(laps.select("*", *[F.lit(None).cast(t).alias(c) for c, t in CONFORMED_LAP_FIELDS if c not in laps.columns]))
    keep, compared = ingest.keep_first_landing, set()

    def kept(rows, key):
        compared.update(r.event_id for r in rows.select("event_id").collect())
        return keep(rows, key)
    monkeypatch.setattr(ingest, "keep_first_landing", kept)
    table = lap_table(spark, f"{fresh_dir(spark, 'landed-again')}/laps_raw").ensure()
    merge_arrivals(table, laps, LAP_KEY, "stream#0")
    merge_arrivals(table, laps.limit(0), LAP_KEY, "stream#1")
    stored = [(r.event_id, r.DriverNumber, r.LapNumber, r.loaded_at) for r in table.read().collect()]
    assert sorted(stored, key=str) == sorted([
        (1, "1", 1, early), (1, "1", 1, early), (1, None, 1, early), (1, "1", None, early),
        (2, "1", 1, early), (2, "1", 2, late), (2, None, None, early), (2, None, None, late)], key=str)
    assert compared == {2}

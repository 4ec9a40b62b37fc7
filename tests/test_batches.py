"""Tables written by streams in batches: replays, merges beside readers, and the current listings."""

import os

import pytest
from pyspark.sql import functions as F

from comparing import duck, multiset, same_rows
from tabreg import jobs
from tabreg.sources.tables import read_listings
from tabreg.streaming import (
    BatchTable, current_listings_stream, current_listings_table, daily_counts, daily_quality_stream,
    daily_quality_table, drain, late_listings_table, merged_daily_quality,
)
from tabreg.streaming.batches import first_to_merge


@pytest.fixture()
def totals(spark, scratch):
    """A table of amounts per name, added up."""
    return BatchTable(spark, f"{scratch}/totals", "name string, amount long",
                      lambda rows: rows.groupBy("name").agg(F.sum("amount").alias("amount")))


def batch(spark, *rows):
    return spark.createDataFrame(rows, "name string, amount long")


def batches_of(table):
    """First and last batch of every folder that a reader opens."""
    return [os.path.basename(folder).rpartition("-")[0] for folder in table.folders()]


def test_reader_finds_every_batch_once_around_merges(spark, totals):
    assert totals.read().count() == 0
    totals.merge()
    for number in range(5):
        totals.write(batch(spark, ("a", 1), ("a", 1), (f"b{number}", 10)), number)
    expected = multiset([("a", 10), *[(f"b{number}", 10) for number in range(5)]])
    before = totals.read()
    totals.merge()
    assert len(totals.folders()) == 1 and len(totals.replaced_folders()) == 5
    assert multiset(totals.read().collect()) == multiset(before.collect()) == expected
    totals.write(batch(spark, ("a", 5)), 5)
    totals.merge()
    totals.merge()
    assert len(totals.folders()) == 1 and totals.replaced_folders() == []
    assert totals.read().where("name = 'a'").first()["amount"] == 15


def test_replayed_batches_count_once_also_after_a_merge(spark, totals):
    totals.write(batch(spark, ("a", 1)), 0)
    totals.write(batch(spark, ("a", 1)), 0)
    totals.write(batch(spark, ("a", 1)), 1)
    totals.merge()
    totals.write(batch(spark, ("a", 1)), 1)
    assert totals.read().collect() == [("a", 2)]


def test_write_or_merge_cut_short_is_not_read_and_can_be_repeated(spark, totals):
    for number in range(3):
        totals.write(batch(spark, ("a", 1)), number)
    totals.merge()
    # What is left when the process ends before the folder is complete.
    os.remove(f"{totals.folders()[0]}/_SUCCESS")
    assert totals.read().collect() == [("a", 3)]
    totals.merge()
    assert len(totals.folders()) == 1 and totals.read().collect() == [("a", 3)]


def test_current_listings_in_any_order_and_batching(spark, data_root, scratch):
    for tables, order, files, merge_every in (("odd", F.col("ingested_at"), 3, None), ("odd", F.col("ingested_at").desc(), 4, 2),
                                              ("sf0.001", F.xxhash64("ingested_at"), 5, 3)):
        base = f"{scratch}/{tables}-{files}"
        rows = read_listings(spark, f"{data_root}/{tables}")
        for half in (0, 1):
            wave = rows.where(F.pmod(F.xxhash64("ingested_at", "listing_id"), F.lit(2)) == half)
            wave.repartitionByRange(files, order).write.mode("append").parquet(f"{base}/landing")
            drain(current_listings_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/state", 1, merge_every=merge_every))
        expected = duck(f"{data_root}/{tables}").execute(jobs.CURRENT_LISTINGS_SQL).fetchall()
        assert same_rows(current_listings_table(spark, f"{base}/out").read().collect(), expected)


def test_stream_merges_leave_earlier_merged_batches_as_they_are(spark, small_dir, scratch):
    rows = read_listings(spark, small_dir).limit(60)
    rows.repartition(6).write.parquet(f"{scratch}/landing")
    drain(current_listings_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/state", 1, merge_every=2))
    table = current_listings_table(spark, f"{scratch}/out")
    assert batches_of(table) == ["0-1", "2-3", "4-5"]
    assert table.read().agg(F.sum("deliveries")).first()[0] == 60


def test_merged_folders_are_merged_in_turn(spark, totals):
    for done in range(1, 9):
        totals.write(batch(spark, ("a", 1)), done - 1)
        if done % 2 == 0:
            totals.merge(first_to_merge(done, 2, fan_in=3))
    assert batches_of(totals) == ["0-5", "6-7"]
    assert totals.read().collect() == [("a", 8)]


def test_newest_delivery_replaces_the_older_one_whole(spark, small_dir, scratch):
    row = read_listings(spark, small_dir).where("fuel IS NOT NULL").limit(1)
    later = row.withColumn("fuel", F.lit(None).cast("string")).withColumn("ingested_at", F.expr("ingested_at + interval 1 day"))
    table = current_listings_table(spark, f"{scratch}/out")
    for number, rows in enumerate((later, row, row)):
        table.write(rows.withColumn("deliveries", F.lit(1).cast("long")), number)
    got = table.read().collect()
    assert [(r["fuel"], r["deliveries"]) for r in got] == [(None, 3)]


def test_merging_day_counts_while_the_stream_runs(spark, odd_dir, scratch):
    raw = read_listings(spark, odd_dir)
    landing, out, late, state = (f"{scratch}/{name}" for name in ("landing", "out", "late", "state"))
    raw.repartition(4).write.parquet(landing)
    running = daily_quality_stream(spark, landing, out, state, late_rows_dir=late, max_files_per_trigger=1, until_caught_up=False)
    for query in running:
        query.processAllAvailable()
    tables = daily_quality_table(spark, out), late_listings_table(spark, late)
    for table in tables:
        table.merge()
    raw.write.mode("append").parquet(landing)
    for query in running:
        query.processAllAvailable()
        query.stop()
    twice = multiset(daily_counts(raw.unionAll(raw)).collect())
    assert multiset(merged_daily_quality(spark, out, late).collect()) == twice
    for table in tables:
        table.merge()
        assert len(table.folders()) == 1
    assert multiset(merged_daily_quality(spark, out, late).collect()) == twice

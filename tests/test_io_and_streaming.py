"""Delimited text round trips, the batch ingest job, and streaming ingestion with restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.plans import prepare
from revlens.plans.reviews import ReviewTables
from revlens.sources import load_delimited, read_delimited, read_feed, write_delimited
from revlens.streaming import feed
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_delimited_round_trip_keeps_padding_accents_and_nulls(spark):
    src = read_feed(spark, data_dir("odd"))
    path = tempfile.mkdtemp(prefix="feed-text-")
    write_delimited(src, path + "/t")
    rows, bad = read_delimited(spark, path + "/t", S.FEED_SCHEMA)
    assert bad.count() == 0
    assert _rows(rows, S.FEED_COLUMNS) == _rows(src, S.FEED_COLUMNS)


def test_delimited_reports_bad_lines(spark):
    path = tempfile.mkdtemp(prefix="bad-text-")
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("a;b\n1; France \nnot-a-number;x\n2;NA\n3;x;extra\n")
    schema = "a int, b string"
    from pyspark.sql.types import StructType

    rows, bad = read_delimited(spark, path, StructType.fromDDL(schema))
    assert sorted(tuple(r) for r in rows.collect()) == [(1, " France "), (2, None)]
    assert bad.count() == 2


def test_text_with_a_line_break_is_reported_and_never_cut(spark):
    """The rows are made up for the test."""
    path = tempfile.mkdtemp(prefix="broken-text-")
    source = spark.createDataFrame([(1, "one\ntwo"), (2, 'say "hi"; go'), (3, "x")], "a int, b string")
    write_delimited(source, path + "/t")
    rows = load_delimited(spark, path + "/t", source.schema, path + "/bad")
    assert sorted(tuple(r) for r in rows.collect()) == [(2, 'say "hi"; go'), (3, "x")]
    assert sorted(r.line for r in spark.read.parquet(path + "/bad").collect()) == ['1;"one', 'two"']


def test_batch_ingest_rerun_is_stable(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="ingest-")
    clean, quarantine = prepare.run_ingest(spark, folder, out)
    first = (clean.count(), quarantine.count())
    clean, quarantine = prepare.run_ingest(spark, folder, out)
    assert (clean.count(), quarantine.count()) == first
    raw_ids = read_feed(spark, folder).select(S.REVIEW_ID).distinct().count()
    assert first[0] + first[1] == raw_ids
    assert clean.join(quarantine, S.REVIEW_ID).count() == 0
    assert clean.select(S.REVIEW_ID).distinct().count() == first[0]


def _split_feed(spark, folder, parts):
    """Write the feed as ``parts`` files in arrival order, plus late copies of early reviews."""
    src = read_feed(spark, folder)
    target = tempfile.mkdtemp(prefix="feed-files-")
    ordered = src.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(S.INGESTED_AT, S.REVIEW_ID)))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").write.parquet(f"{target}/tmp{p}")
    late = ordered.where(F.col("_part") == 1).drop("_part").limit(25)
    late.write.parquet(f"{target}/late")
    return target


def _move_in(spark, target, name, index):
    df = spark.read.parquet(f"{target}/{name}")
    df.coalesce(1).write.parquet(f"{target}/ready{index:03d}")
    for f in os.listdir(f"{target}/ready{index:03d}"):
        if f.endswith(".parquet"):
            os.link(f"{target}/ready{index:03d}/{f}", f"{target}/feed-{index:03d}.parquet")


def test_streaming_ingest_restarts_without_loss_or_doubles(spark):
    folder = data_dir("odd")
    target = _split_feed(spark, folder, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    glob = "feed-*.parquet"
    _move_in(spark, target, "tmp1", 1)
    _move_in(spark, target, "tmp2", 2)
    feed.run_stream_ingest(spark, target, out, glob, max_files_per_trigger=1)
    feed.run_stream_daily_scores(spark, target, out + "/daily-job", glob, max_files_per_trigger=1)
    _move_in(spark, target, "tmp3", 3)
    _move_in(spark, target, "tmp4", 4)
    _move_in(spark, target, "late", 5)
    feed.run_stream_ingest(spark, target, out, glob, max_files_per_trigger=1)
    feed.run_stream_daily_scores(spark, target, out + "/daily-job", glob, max_files_per_trigger=1)

    batch = ReviewTables.of(spark, folder)
    assert _rows(feed.streamed_clean(spark, out), S.FEED_COLUMNS) == _rows(batch.clean, S.FEED_COLUMNS)
    assert _rows(feed.streamed_quarantine(spark, out), [S.REVIEW_ID, "reason"]) == _rows(
        batch.quarantine, [S.REVIEW_ID, "reason"]
    )
    daily = feed.latest_daily_scores(spark, out + "/daily-job")
    expected = prepare.daily_series(spark, folder)
    got = {r["review_day"]: (r["n_reviews"], r["mean_score"]) for r in daily.collect()}
    want = {r["review_day"]: (r["n_reviews"], r["mean_score"]) for r in expected.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])

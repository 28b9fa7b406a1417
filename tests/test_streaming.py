"""Streams against their batch results, in one batch and in many late batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dealscope.plans import  service
from dealscope.schemas import TABLES
from dealscope.sources.workspace import new_location
from dealscope.streaming import jobs as S
from dealscope.streaming.tables import BucketedTable
from tests.conftest import rows_of


def _split(spark, folder, name, parts, seed=7, shuffle=True):
    """Write table ``name`` as ``parts`` files; shuffled, their order mixes old and new rows."""
    df = spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")
    rows = df.orderBy(df.columns[0]).collect()
    if shuffle:
        random.Random(seed).shuffle(rows)
    target = new_location(spark, "split") + f"/{name}.parquet"
    size = max(1, len(rows) // parts + 1)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{target}/part={i:03d}")
    return target.rsplit("/", 1)[0]


def _stream_files(spark, folder, name):
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", 1).parquet(
        f"{folder}/{name}.parquet/*"
    )


def test_restart_resumes_without_repeats(spark, small):
    # The log is split in logging order: its late lines stay within the
    # accepted lateness, as the service's log promises.
    folder = _split(spark, small, "search_requests", 3, shuffle=False)
    state = new_location(spark, "t")
    first = spark.readStream.schema(TABLES["search_requests"]).option("maxFilesPerTrigger", 1).parquet(
        f"{folder}/search_requests.parquet/part=000"
    )
    S.request_counts_stream(first, state)
    again = _stream_files(spark, folder, "search_requests")
    got = S.request_counts_stream(again, state)
    expected = service.request_volume_hourly(spark, small)
    assert rows_of(got.select("endpoint", "hour", "requests")) == rows_of(expected)


def test_report_refresh_stream_keeps_untouched_reports(spark, small):
    got = S.stream_report_refresh(spark, small)
    old = {r.query_key: r for r in spark.read.parquet(f"{small}/stored_reports.parquet").collect()}
    new = {r.query_key: r for r in got.collect()}
    assert set(old) <= set(new)
    assert got.groupBy("query_key").count().filter(F.col("count") > 1).count() == 0


def test_phrase_reports_stream_equals_the_batch_job(spark, small):
    src = _stream_files(spark, _split(spark, small, "offer_listings", 6), "offer_listings")
    got = S.phrase_reports_stream(src, new_location(spark, "t"))
    assert rows_of(got) == rows_of(service.phrase_reports(spark, small).select(*got.columns))


def test_a_batch_touches_only_the_buckets_of_its_groups(spark):
    """Made-up state of 200 groups, then batches that change one of them."""
    root = new_location(spark, "t")
    schema = spark.createDataFrame([], "k string, v int").schema
    table = BucketedTable(spark, root, schema, ["k"])
    table.write(spark.createDataFrame([(f"k{i}", j) for i in range(200) for j in range(2)] + [(None, 7)], schema), 0)
    assert table.current().count() == 401
    key = spark.createDataFrame([("k5",)], "k string")
    found = table.touched(key, 1)
    assert rows_of(found) == [("k5", 0), ("k5", 1)]
    assert len({path.rsplit("/", 2)[1] for path in found.inputFiles()}) == 1
    for batch, value in ((1, 3), (2, 4), (2, 5), (3, 6), (4, 8)):  # the second batch is tried twice
        table.write(spark.createDataFrame([("k5", value)], schema), batch)
        assert rows_of(table.touched(key, batch + 1)) == [("k5", value)]
        assert table.current().count() == 400
    assert rows_of(table.touched(key, 4)) == [("k5", 6)]
    assert rows_of(table.touched(spark.createDataFrame([(None,)], "k string"), 9)) == [(None, 7)]
    assert sorted(path.rsplit("/", 1)[1] for path in _names(spark, f"{root}/versions/*")) == ["000000000000", "000000000003", "000000000004"]


def _names(spark, pattern):
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [f.getPath().toString() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)]


def test_report_refresh_stream_equals_the_batch_refresh(spark, medium):
    got = S.stream_report_refresh(spark, medium)
    expected = service.refresh_searches(spark, medium)
    assert rows_of(got) == rows_of(expected.select(*got.columns))

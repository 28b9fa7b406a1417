"""Day-by-day replay and the restartable ingest, against the one-shot results."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F
from dealscope.operators.ingest import ingest
from dealscope.schemas import LISTINGS
from dealscope.sources.tables import listings, responses
from dealscope.streaming.tables import stored_once


def test_stored_once_ignores_a_cut_off_write(spark, tmp_path):
    (tmp_path / "base" / "cut" / "_temporary").mkdir(parents=True)
    rows = spark.range(7)
    assert stored_once(rows, str(tmp_path / "base")).count() == 7
    assert stored_once(spark.range(3), str(tmp_path / "base")).count() == 7


DAYS, PHRASES = 12, 200


def _log_of_many_phrases(spark):
    """Made-up listings: every phrase on the first day, then one phrase a day."""
    seen = [(k, 0) for k in range(PHRASES)] + [(day, day) for day in range(1, DAYS)]
    rows = [(f"p{k}", dt.datetime(2026, 3, 2) + dt.timedelta(days=day), k + 1000 * day) for k, day in seen for _ in range(3)]
    log = spark.createDataFrame(rows, "search_query string, observed_at timestamp_ntz, response_id long")
    return log.select(*(f.name if f.name in log.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LISTINGS.fields))

"""The distributed exact median against a brute-force median."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from dealscope.operators.stats import exact_median


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in ["a", "b", "c", None]:
        n = rng.randint(1, 400)
        for _ in range(n):
            # Many repeated values, some spread over several decades.
            rows.append((g, float(rng.choice([1.0, 2.0, 2.0, 3.5])) if rng.random() < 0.5 else rng.uniform(0.01, 500)))
    rows.append(("single", 7.0))
    rows += [("pair", 2.0), ("pair", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        expected[g] = statistics.median([v for k, v in rows if k == g])
    assert set(got) == set(expected)
    for g, m in expected.items():
        assert got[g] == m, (g, got[g], m)


def test_exact_median_agrees_with_spark_median(spark, small):
    df = spark.read.parquet(f"{small}/offer_listings.parquet").filter("price > 0 AND price < double('inf')")
    mine = {r.search_query: r.median for r in exact_median(df, ["search_query"], "price").collect()}
    spark_median = {
        r.search_query: r.m for r in df.groupBy("search_query").agg(F.median("price").alias("m")).collect()
    }
    assert mine == spark_median

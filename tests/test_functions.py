"""Column expressions on hand-picked text."""

from __future__ import annotations

from dealscope.functions import clean_phrase, key_of_clean_phrase, key_of_phrase, phrase_of_key


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr("t")).collect()]


def test_key_trims_unicode_white_space_and_keeps_inner_tabs(spark):
    values = [" Big TV ", "Big TV", "　Big TV\n", "Big\tTV", "ÉCRAN Tv", None, "  "]
    assert _one(spark, key_of_phrase, values) == [
        "big_tv", "big tv", "big_tv", "big\ttv", "écran_tv", None, "",
    ]


def test_clean_phrase_collapses_runs(spark):
    values = ["  Big \t\n TV  ", "Big  TV", "a", " ", None]
    assert _one(spark, clean_phrase, values) == ["Big TV", "Big TV", "a", "", None]
    assert _one(spark, lambda c: key_of_clean_phrase(clean_phrase(c)), values)[:2] == ["big_tv", "big_tv"]


def test_tracked_phrase_of_key(spark):
    assert _one(spark, phrase_of_key, ["big_tv", "a_b_c", "all"]) == ["big tv", "a b c", "all"]

"""Offers whose titles name an accessory instead of the product searched for.

A cover listed under a phone is far cheaper than the phone, so prices teach the
model.  It then judges titles alone: by the words that a title adds to its
phrase, and so it also knows a dear accessory and a cheap phone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions import key_of_phrase
from dealscope.operators.quality import Quality, quality_of_scores
from dealscope.operators.scoring import filter_valid_prices
from dealscope.sources.workspace import persist_and_read

CHEAP = 0.2  # of the phrase's median price
FOLDS = 3
WORD_SLOTS = 1 << 16
_WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), _WORD_BREAK), lambda w: w != "")


def added_words(pairs: DataFrame) -> DataFrame:
    """Add ``words``: those of the title that its phrase lacks, alone and in pairs as they follow each other."""
    added = pairs.withColumn("_phrase", _words("search_query")).withColumn("_title", _words("product_name"))
    added = added.withColumn("_added", F.filter("_title", lambda w: ~F.array_contains("_phrase", w)))
    follow = F.zip_with("_added", F.slice("_added", 2, F.greatest(F.size("_added"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return added.withColumn("words", F.concat("_added", follow)).drop("_phrase", "_title", "_added")


def labelled_titles(listings: DataFrame) -> DataFrame:
    """Each phrase with each title listed under it, and whether its median price is an accessory's."""
    valid = filter_valid_prices(listings).where("search_query is not null")
    typical = valid.groupBy("search_query").agg(F.median("price").alias("_typical"))
    pairs = valid.where("product_name is not null").groupBy("search_query", "product_name").agg(F.median("price").alias("_price"))
    return pairs.join(typical, "search_query").select("search_query", "product_name", (F.col("_price") < CHEAP * F.col("_typical")).cast("double").alias("cheap"))


def train_titles(labelled: DataFrame) -> PipelineModel:
    """Learn from labelled titles; both classes weigh the same in all."""
    n, cheap = labelled.agg(F.count("*"), F.sum("cheap")).first()
    weight = F.when(F.col("cheap") == 1, n / max(1, cheap)).otherwise(n / max(1, n - cheap))
    model = LogisticRegression(labelCol="cheap", weightCol="weight", regParam=0.0005, maxIter=30, standardization=False)
    return Pipeline(stages=[HashingTF(numFeatures=WORD_SLOTS, binary=True, inputCol="words", outputCol="features"), model]).fit(
        labelled.withColumn("weight", weight)
    )


@dataclass(frozen=True)
class AccessoryFlags:
    """Scored titles, the quality they reach, and the model for new offers (None without a cheap title)."""

    titles: DataFrame
    quality: Quality
    model: PipelineModel | None


def flag_accessories(listings: DataFrame) -> AccessoryFlags:
    """How likely each title names an accessory of what its phrase asks for.

    ``titles`` has one row per distinct phrase and title with a usable price,
    with ``score`` from 0 to 1 and ``is_accessory`` from a half.  Phrases are
    dealt to folds by key, and a title is scored by a model that saw no title
    of its fold.  Without a cheap title to learn from nothing is an accessory.
    """
    fold = F.pmod(F.xxhash64(key_of_phrase("search_query")), F.lit(FOLDS)).cast("int").alias("fold")
    pairs = persist_and_read(added_words(labelled_titles(listings)).select("*", fold), "labelled-titles")
    columns = ["search_query", "product_name", "cheap"]
    if pairs.where("cheap = 1").isEmpty():
        scored, model = pairs.select(*columns, F.lit(0.0).alias("score")), None
    else:
        model, scored = train_titles(pairs), None
        for number in range(FOLDS):
            part = score_titles(pairs.where(F.col("fold") == number), train_titles(pairs.where(F.col("fold") != number)))
            scored = part if scored is None else scored.union(part)
        scored = persist_and_read(scored.select(*columns, "score"), "scored-titles")
    titles = scored.select("search_query", "product_name", "score", (F.col("score") >= 0.5).alias("is_accessory"))
    return AccessoryFlags(titles, quality_of_scores(scored, "score", F.col("cheap") == 1), model)


def score_titles(titles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score`` to rows that have ``words`` (see ``added_words``)."""
    return model.transform(titles).withColumn("score", vector_to_array("probability")[1])

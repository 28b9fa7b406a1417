"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.embedding_neardup import near_duplicate_vectors
from dealscope.llm.language_id import language_of, train_language_trees
from dealscope.llm.license_scan import licenses_of
from dealscope.llm.lm_scoring import language_model_scores
from dealscope.llm.ngram_join import near_duplicate_groups
from dealscope.llm.packing import pack_sequences
from dealscope.llm.quality import quality_of, train_quality_model
from dealscope.llm.retrieval_packing import pack_related
from dealscope.llm.sentencepieces import decode_pieces, encode_pieces
from dealscope.llm.sharding import assign_shards
from dealscope.llm.term_tree_search import rank_documents
from dealscope.llm.topk_search import top_k_by_inner_product
from dealscope.llm.whitening import identity_error, whiten
from dealscope.sources.tables import read_table
from dealscope.sources.workspace import persist_and_read

GOOD_SCORE = 0.7  # quality score from which a document counts as good


def fold(folds: int) -> Column:
    """Fold of a document: a checksum of its id, so that the split never depends on the content."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def held_out(folds: int, fold_number: int) -> Column:
    """Whether a document is kept out of training; one without an id teaches nothing either."""
    return F.coalesce(fold(folds) == fold_number, F.lit(True))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with trees learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    found = language_of("text", train_language_trees(docs.where("not held_out")), docs)
    docs = docs.select("doc_id", "held_out", found.alias("found"))
    return docs.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with language models learnt from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits"]
    return language_model_scores(docs, ~held_out(5, 1)).withColumn("held_out", held_out(5, 1)).select(columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model learnt from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out(4, 2).alias("held_out"))
    weights = train_quality_model(docs.where("not held_out"), read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", "held_out", quality_of("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of the same label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return top_k_by_inner_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the bytes of all documents into training sequences of four permitted lengths."""
    return pack_sequences(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode each document with a SentencePiece model and check that decoding restores it.

    Without ``model_path`` the model is read from the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("pieces", encode_pieces("text", model_path, docs))
    restored = decode_pieces("pieces", model_path, docs).eqNullSafe(F.col("text"))
    return docs.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", restored.alias("restored"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes, equal texts together."""
    return assign_shards(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, with the notice sentences found in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", licenses_of("text").alias("found"))
    return docs.select("doc_id", "found.licenses", "found.sentences")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of each embedding, one row per component.

    Embeddings are first rounded down to whole 1024ths and shifted, so that each
    row's squared deviation from the mean can be stated exactly.
    """
    whole = F.transform("embedding", lambda c: F.when(F.abs(c) < float("inf"), F.floor(c.cast("double") * 1024) + 100_000))
    rows, found = whiten(read_table(spark, folder, "embeddings").select("vec_id", whole.alias("x")), "vec_id", "x")
    rows = persist_and_read(rows, "whitened-vectors")
    squares = F.transform(F.zip_with("x", F.lit(found.sums), lambda x, s: x * found.n - s), lambda d: d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    parts = rows.select("vec_id", deviation.cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(found.explained.tolist()).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(identity_error(rows)).alias("identity_error"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked test questions."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def related_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4,096 with related documents together.

    Without ``tokenizer_path`` the tokenizer is read from the folder that TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_related(read_table(spark, folder, "documents"), tokenizer_path, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

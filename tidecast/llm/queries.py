"""Runnable jobs of the corpus operators: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import byte_tokens, decontamination, language, near_vectors, page_text, quality, repeated_text, simhash, token_alignment, token_files, toxicity, url_filter
from tidecast.llm.training_rows import in_fold, labelled_texts
from tidecast.session import shared_dir

#: Labelled documents that a classifier is fitted on, at most.
TOXICITY_ROWS = 10_000
LANGUAGE_ROWS = 1_500
QUALITY_ROWS = 10_000

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to a token folder and read it back: where each document starts, its length and checksum."""
    return token_files.pack_documents(_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=1)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and group of every vector."""
    return near_vectors.near_duplicates(_table(spark, tables_dir, "embeddings"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte of a 100-byte string that occurred earlier in the corpus: what goes from each document, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_text.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's address."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out fifth of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train(labelled_texts(docs, labels.where(~in_fold("doc_id", 5, 0)), "toxic", TOXICITY_ROWS))
    return toxicity.score(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprint and smallest connected document of each."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(labelled_texts(docs, docs.select("doc_id", "lang").where(~in_fold("doc_id", 4, 2)), "lang", LANGUAGE_ROWS))
    return language.predict(docs, model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def byte_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again: token count and digests of ids and bytes."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_tokens.decode(byte_tokens.encode(docs, ranks).drop("text"), ranks).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality model fitted without the held-out quarter of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality.train(labelled_texts(docs, labels.where(~in_fold("doc_id", 4, 2)), "quality", QUALITY_ROWS))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with a model that never saw the held-out quarter of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score(docs, quality_model(spark, tables_dir)).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item that it covers."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts and reader comments."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages, page_text.train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary over every document: groups, overlapping tokens, and how common their pairs are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_alignment.Alignment(docs, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")).documents()

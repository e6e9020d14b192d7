"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to one of ``folds`` equal parts, by the checksum of its key as text; a null key never does."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, spread evenly over the ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the column
    named by ``label``.  Only the ids are sorted to choose the sample, so no text
    is read for a document outside it, and the ids are few enough to broadcast.
    A document labelled several times counts once, with its highest label.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidecast.llm.text_bytes import LOWER, mix, slice_hashes, text_blocks, text_buffer, word_hashes
from tidecast.session import ship_package

FEATURE_BITS = 20
STEM_BYTES = 4


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every word, word stem, pair of neighbouring words and pair with one word between."""
    words, starts, ends, firsts = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    stems = slice_hashes(LOWER[data], starts, np.minimum(ends - starts, STEM_BYTES))
    numbers, texts = [words, mix(stems + np.uint64(1))], [text, text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        numbers.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        texts.append(text[gap:][same])
    return np.concatenate(texts), (np.concatenate(numbers) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """The features with a weight other than zero, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, rate: float = 1.0, smoothing: float = 1.0, l1: float = 4.0, l2: float = 1.0, passes: int = 5) -> ToxicityModel:
    """Fit on the distinct features of each text.

    FTRL-proximal (McMahan et al., "Ad Click Prediction") keeps a rate per feature
    and sets weights whose evidence stays below ``l1`` to exactly zero.
    """
    size = 1 << FEATURE_BITS
    slope, squares = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(5)

    def weights(at: np.ndarray) -> np.ndarray:
        z = slope[at]
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((smoothing + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], size)
            now = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - labels[i]
            grown = squares[at] + gradient * gradient
            slope[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    found = weights(np.arange(size + 1))
    kept = np.flatnonzero(found[:-1])
    return ToxicityModel(kept.astype(np.int32), found[kept].astype(np.float32), float(found[-1]))


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample with ``text`` and ``label`` (0 or 1).  The texts are hashed on the executors."""
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(0))):
                text, feature = hashed_ngrams(data, offsets)
                pairs = np.unique((text << FEATURE_BITS) | feature)
                cuts = np.searchsorted(pairs >> FEATURE_BITS, np.arange(1, last - first))
                made = [part.astype("<i4").tobytes() for part in np.split(pairs & ((1 << FEATURE_BITS) - 1), cuts)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), batch.column(1).slice(first, last - first)], ["features", "label"])

    rows = labelled.selectExpr("text", "cast(label as double) label").mapInArrow(batches, "features binary, label double").toArrow()
    features = [np.frombuffer(value, "<i4") for value in rows.column("features").to_pylist()]
    labels = rows.column("label").to_numpy()
    order = sorted(range(len(features)), key=lambda i: (len(features[i]), features[i].tobytes()))
    return fit_ftrl([features[i] for i in order], labels[order])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each whole ``text``.

    A null text or one without words gets the score of the intercept alone.
    Repeated rows stay repeated.
    """
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[model.features] = model.weights
        for batch in found:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(1))):
                text, feature = hashed_ngrams(data, offsets)
                weighed = table[feature] != 0
                pairs = np.unique((text[weighed] << FEATURE_BITS) | feature[weighed])
                total = np.bincount(pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)], last - first) + model.intercept
                scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, score double")

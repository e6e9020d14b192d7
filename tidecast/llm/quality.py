"""Document quality by attention over passages.

Every passage of a document is encoded on its own; gated attention learns from
document labels which passages matter (Ilse et al., "Attention-based Deep
Multiple Instance Learning"), and the weighted sum of the passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from tidecast.llm.text_bytes import text_blocks, text_buffer, word_hashes
from tidecast.session import ship_package

PASSAGE_WORDS = 64
HIDDEN, GATES = 16, 8
#: Documents with at least this score are good enough to keep.
ACCEPTED = 0.7

#: Kinds of bytes whose shares describe a passage.
_KINDS = [" ", "\n\r\t", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#$%&*@^~", "|<>/\\=_+", "'\"()[]{}-"]
_KIND = np.full(256, len(_KINDS), np.int64)
for _number, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode())] = _number
_KIND[128:] = len(_KINDS) + 1
FEATURES = len(_KINDS) + 2 + 4


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and for each text the index of its first passage.

    A passage is a run of ``PASSAGE_WORDS`` words with what follows them; a text
    without words is one passage.
    """
    words, starts, ends, firsts = word_hashes(data, offsets)
    counts = np.diff(firsts)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first_passage = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(counts)), per_text)
    within = np.arange(len(text)) - first_passage[text]
    head = firsts[text] + within * PASSAGE_WORDS
    begins = np.where(within > 0, np.append(starts, 0)[np.minimum(head, len(starts))], offsets[text])
    sizes = np.diff(np.append(begins, len(data)))
    n = len(text)
    of_byte = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(of_byte * (len(_KINDS) + 2) + _KIND[data], minlength=n * (len(_KINDS) + 2)).reshape(n, -1)
    n_words = np.minimum(counts[text] - within * PASSAGE_WORDS, PASSAGE_WORDS)
    of_word = np.repeat(np.arange(n), n_words)
    order = np.lexsort((words, of_word))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])
    distinct = np.bincount(of_word[order], new, n)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])
    some = np.maximum(n_words, 1)
    features = np.column_stack([
        kinds / np.maximum(sizes, 1)[:, None], distinct / some, np.bincount(of_word, again, n) / some,
        np.bincount(of_word, ends - starts, n) / some / 10, np.log1p(n_words) / 4,
    ])
    return features.astype(np.float32), first_passage


class QualityModel:
    """Passage encoder, gated attention and classifier."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "tanh": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "classify": (HIDDEN,), "bias": (1,)}
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)
        self.parts = {name: random.normal(0, 1 / np.sqrt(shape[0]), shape) * (not name.endswith("bias")) for name, shape in shapes.items()}

    def forward(self, features: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the texts whose passages begin at ``firsts`` (one more than texts), with what led to them."""
        p, sizes = self.parts, np.diff(firsts)
        x = (features - self.mean) / self.spread
        hidden = np.tanh(x @ p["encode"] + p["encode_bias"])
        signal, gate = np.tanh(hidden @ p["tanh"]), 1 / (1 + np.exp(-hidden @ p["gate"]))
        energy = (signal * gate) @ p["attend"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, firsts[:-1]), sizes))
        weight /= np.repeat(np.add.reduceat(weight, firsts[:-1]), sizes)
        pooled = np.add.reduceat(weight[:, None] * hidden, firsts[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ p["classify"] + p["bias"], -30, 30)))
        return {"x": x, "hidden": hidden, "signal": signal, "gate": gate, "weight": weight, "pooled": pooled, "score": score}

    def gradients(self, features: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        p, f, sizes = self.parts, self.forward(features, firsts), np.diff(firsts)
        error = (f["score"] - labels) / len(labels)
        back = np.repeat(error, sizes)[:, None] * p["classify"]
        to_weight = (back * f["hidden"]).sum(1)
        energy = f["weight"] * (to_weight - np.repeat(np.add.reduceat(f["weight"] * to_weight, firsts[:-1]), sizes))
        to_signal = energy[:, None] * p["attend"] * f["gate"] * (1 - f["signal"] ** 2)
        to_gate = energy[:, None] * p["attend"] * f["signal"] * f["gate"] * (1 - f["gate"])
        to_hidden = (f["weight"][:, None] * back + to_signal @ p["tanh"].T + to_gate @ p["gate"].T) * (1 - f["hidden"] ** 2)
        return {
            "encode": f["x"].T @ to_hidden, "encode_bias": to_hidden.sum(0), "tanh": f["hidden"].T @ to_signal, "gate": f["hidden"].T @ to_gate,
            "attend": (f["signal"] * f["gate"]).T @ energy, "classify": f["pooled"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, passes: int = 30, batch: int = 64, rate: float = 0.01) -> QualityModel:
        """Adam over batches of texts, each an array of passage features."""
        everything = np.concatenate(texts)
        self.mean, self.spread = everything.mean(0), everything.std(0) + 1e-3
        order, step = np.random.default_rng(12), 0
        first = {k: np.zeros_like(v) for k, v in self.parts.items()}
        second = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for turn in range(passes):
            for chosen in np.array_split(order.permutation(len(texts)), max(1, len(texts) // batch)):
                some = [texts[i] for i in chosen]
                firsts = np.concatenate([[0], np.cumsum([len(text) for text in some])])
                step += 1
                for name, slope in self.gradients(np.concatenate(some), firsts, labels[chosen]).items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.001 * (slope**2 - second[name])
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                    self.parts[name] -= rate * (1 - turn / passes) * move
        return self


def train(labelled: DataFrame) -> QualityModel:
    """Fit on a bounded sample with ``text`` and ``label`` (0 or 1).  Passages are described on the executors."""
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(0))):
                features, firsts = passages(data, offsets)
                made = [features[a:b].tobytes() for a, b in zip(firsts, firsts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), batch.column(1).slice(first, last - first)], ["features", "label"])

    rows = labelled.selectExpr("text", "cast(label as double) label").mapInArrow(batches, "features binary, label double").toArrow()
    found = sorted(zip(rows.column("features").to_pylist(), rows.column("label").to_pylist(), strict=True))
    if not found:
        return QualityModel()
    return QualityModel().fit([np.frombuffer(value, np.float32).reshape(-1, FEATURES) for value, _ in found], np.array([label for _, label in found]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better) of each whole ``text``; an existing ``score`` is replaced.

    A null text is scored as an empty one.  Repeated rows stay repeated.
    """
    ship_package()
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields]).add("score", DoubleType())

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(batch.schema.get_field_index("text")))):
                part = batch.slice(first, last - first)
                scores = model.forward(*passages(data, offsets))["score"]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    return docs.mapInArrow(batches, schema)

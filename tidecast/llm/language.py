"""Language of every word by a linear-chain conditional random field.

Words are labelled together with their neighbours, so texts that switch between
languages are followed through the switch.  A document's language is the one to
which its words belong most, by the words' forward-backward probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.text_bytes import LOWER, mix, slice_hashes, text_blocks, text_buffer, word_hashes
from tidecast.session import ship_package

FEATURE_BITS = 16
#: Words of a training sequence.
SEQUENCE_WORDS = 32


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word number and feature number: the word itself (its place in the lexicon), prefixes and suffixes, and all byte trigrams."""
    text, sizes, every = LOWER[data], ends - starts, np.arange(len(words))
    owners, numbers = [every], [words]
    for size in (1, 2, 3, 4):
        length = np.minimum(sizes, size)
        owners += [every, every]
        numbers += [mix(slice_hashes(text, starts, length) + np.uint64(size)), mix(slice_hashes(text, ends - length, length) + np.uint64(10 + size))]
    grams = np.maximum(sizes - 2, 0)
    owner = np.repeat(every, grams)
    at = np.arange(int(grams.sum())) - np.repeat(np.cumsum(grams) - grams - starts, grams)
    codes = (text[at].astype(np.uint64) << np.uint64(16)) | (text[at + 1].astype(np.uint64) << np.uint64(8)) | text[at + 2].astype(np.uint64)
    owners.append(owner)
    numbers.append(mix((codes + np.uint64(1 << 30)) * np.uint64(0x9E3779B97F4A7C15)))
    return np.concatenate(owners), (np.concatenate(numbers) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Probability of each label for each word of a stream of texts.

    ``emissions`` (words x labels) and ``transitions`` (from x to) hold factors,
    ``begins`` marks the first word of each text.  The stream is worked on as many
    columns at once: the factors of a column are first multiplied into one matrix,
    the matrices give every column's entry and exit messages, and then the
    messages within the columns follow.  The result is that of one long pass.
    """
    n, k = emissions.shape
    depth = max(1, int(np.sqrt(n) // 2))
    columns = -(-n // depth)
    padded = np.ones((columns * depth, k))
    padded[:n] = emissions
    first = np.ones(columns * depth, bool)  # what fills the last column up is no part of its text
    first[:n] = begins
    padded = padded.reshape(columns, depth, k).transpose(1, 0, 2)
    step = np.where(first.reshape(columns, depth).T[:, :, None, None], np.ones((k, k)), transitions) * padded[:, :, None, :]
    whole = step[0]
    for row in step[1:]:
        whole = whole @ row
        whole = whole / whole.sum((1, 2), keepdims=True)
    entry, exits = np.empty((columns, k)), np.empty((columns, k))
    ahead, back = np.ones(k), np.ones(k)
    for i in range(columns):
        entry[i] = ahead
        ahead = ahead @ whole[i]
        ahead = ahead / ahead.sum()
    for i in reversed(range(columns)):
        exits[i] = back
        back = whole[i] @ back
        back = back / back.sum()
    found = np.empty((depth, columns, k))
    for i in range(depth):
        entry = np.einsum("cj,cjk->ck", entry, step[i])
        entry /= entry.sum(1, keepdims=True)
        found[i] = entry
    for i in reversed(range(depth)):
        found[i] *= exits
        exits = np.einsum("cjk,ck->cj", step[i], exits)
        exits /= exits.sum(1, keepdims=True)
    found = found.transpose(1, 0, 2).reshape(-1, k)[:n]
    return found / found.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """Labels, a weight per feature and label, and the factors between neighbouring labels."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Factors of each word; equal words are worked out once."""
        _, index, back = np.unique(words, return_index=True, return_inverse=True)
        owner, feature = word_features(data, starts[index], ends[index], words[index])
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(len(index)))
        total = np.add.reduceat(self.weights[feature[order]], edges)
        return np.exp(total - total.max(1, keepdims=True))[back] + 1e-12


def fit_crf(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, languages: list[str], passes: int = 6, batch: int = 256, rate: float = 0.2) -> LanguageModel:
    """Maximise the likelihood of word labels with AdaGrad.

    A document's language is the label of its words.  Training sequences join the
    words of two documents at a random place, so that the model also learns how
    often and between which languages a text switches.
    """
    k, random = len(languages), np.random.default_rng(21)
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, k)), np.ones((k, k)))
    words, starts, ends, firsts = word_hashes(data, offsets)
    _, index, word = np.unique(words, return_index=True, return_inverse=True)
    owner, feature = word_features(data, starts[index], ends[index], words[index])
    order = np.argsort(owner, kind="stable")
    owner, feature = owner[order], feature[order]
    edges = np.append(np.searchsorted(owner, np.arange(len(index))), len(owner))
    label = np.repeat(labels, np.diff(firsts))
    count = len(words) // SEQUENCE_WORDS
    if not count:
        return model
    word, label = word[: count * SEQUENCE_WORDS].reshape(count, -1), label[: count * SEQUENCE_WORDS].reshape(count, -1)
    seen, seen_moves, moves = np.full((1 << FEATURE_BITS, k), 1e-3), np.full((k, k), 1e-3), np.zeros((k, k))
    for _ in range(passes):
        other, cut = random.permutation(count), random.integers(1, 2 * SEQUENCE_WORDS, count)
        late = np.arange(SEQUENCE_WORDS) >= cut[:, None]
        mixed, truth = np.where(late, word[other], word), np.where(late, label[other], label)
        for rows in np.array_split(random.permutation(count), max(1, count // batch)):
            own, answer = mixed[rows], truth[rows]
            used, local = np.unique(own, return_inverse=True)
            local = local.reshape(own.shape)
            spans = edges[used + 1] - edges[used]
            at = np.arange(int(spans.sum())) - np.repeat(np.cumsum(spans) - spans - edges[used], spans)
            of_word = np.repeat(np.arange(len(used)), spans)
            totals = np.add.reduceat(model.weights[feature[at]], np.cumsum(spans) - spans)
            factors = np.exp(totals - totals.max(1, keepdims=True))[local] + 1e-12
            table = np.exp(moves)
            ahead = np.empty_like(factors)
            ahead[:, 0] = factors[:, 0] / factors[:, 0].sum(1, keepdims=True)
            for t in range(1, SEQUENCE_WORDS):
                now = (ahead[:, t - 1] @ table) * factors[:, t]
                ahead[:, t] = now / now.sum(1, keepdims=True)
            back, gradient, move_gradient = np.ones((len(rows), k)), np.empty_like(factors), np.zeros((k, k))
            for t in reversed(range(SEQUENCE_WORDS)):
                both = ahead[:, t] * back
                gradient[:, t] = both / both.sum(1, keepdims=True)
                if t:
                    pair = ahead[:, t - 1][:, :, None] * table * (factors[:, t] * back)[:, None, :]
                    move_gradient += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
                    back = (factors[:, t] * back) @ table.T
                    back /= back.sum(1, keepdims=True)
            gradient[np.arange(len(rows))[:, None], np.arange(SEQUENCE_WORDS), answer] -= 1
            np.add.at(move_gradient, (answer[:, :-1], answer[:, 1:]), -1)
            by_word = np.stack([np.bincount(local.ravel(), gradient[:, :, j].ravel(), len(used)) for j in range(k)], 1)
            touched, place = np.unique(feature[at], return_inverse=True)
            slope = np.stack([np.bincount(place, by_word[of_word, j]) for j in range(k)], 1) / len(rows)
            seen[touched] += slope**2
            model.weights[touched] -= rate * slope / np.sqrt(seen[touched])
            seen_moves += (move_gradient / len(rows)) ** 2
            moves -= rate * move_gradient / len(rows) / np.sqrt(seen_moves)
    model.transitions, model.weights = np.exp(moves), model.weights.astype(np.float32)
    return model


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample with ``text`` and ``label`` (a language)."""
    rows = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "label").toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    labels = rows.column("label").to_pylist()
    languages = sorted(set(labels))
    order = np.random.default_rng(22).permutation(len(labels))
    data, offsets = text_buffer(rows.column("text").combine_chunks().take(pa.array(order)))
    return fit_crf(data, offsets, np.array([languages.index(labels[i]) for i in order], np.int64), languages)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``language`` and ``score``, the share of the whole ``text``'s words that belong to the language.

    A text that is null or has no letter gets ``und`` and the score 0.  Repeated
    rows stay repeated.
    """
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(1))):
                words, starts, ends, firsts = word_hashes(data, offsets)
                part, count = batch.slice(first, last - first), np.diff(firsts)
                shares = np.zeros((last - first, max(1, len(model.languages))))
                if len(words) and model.languages:
                    begins = np.zeros(len(words), bool)
                    begins[firsts[:-1][count > 0]] = True
                    chances = forward_backward(model.emissions(data, starts, ends, words), model.transitions, begins)
                    shares[count > 0] = np.add.reduceat(chances, firsts[:-1][count > 0]) / count[count > 0, None]
                clear = part.column(2).to_numpy(zero_copy_only=False).astype(bool) & (count > 0) & bool(model.languages)
                best = shares.argmax(1)
                names = [model.languages[i] if ok else "und" for i, ok in zip(best, clear, strict=True)]
                scores = np.where(clear, np.minimum(shares.max(1), 1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "language", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter")
    return docs.select("doc_id", "text", letter).mapInArrow(batches, "doc_id long, language string, score double")

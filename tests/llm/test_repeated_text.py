import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm import repeated_text as rt
from tidecast.llm.suffix_array import permuted_common_prefixes, suffix_array


@pytest.mark.parametrize("letters,size", [(2, 300), (4, 500), (1, 40), (30, 2000)])
def test_suffix_array_and_common_prefixes(letters, size):
    text = np.append(np.random.default_rng(size).integers(1, letters + 1, size), 0).astype(np.uint16)
    order = suffix_array(text, 10**6)
    rows = text.tolist()
    assert order.tolist() == sorted(range(len(rows)), key=lambda i: rows[i:])
    common = permuted_common_prefixes(text, order, 50)
    for a, b in zip(order, order[1:], strict=False):
        same = next(k for k in range(size + 1) if rows[a + k] != rows[b + k])
        assert common[b] == min(same, 50)


def slow(texts, length):
    seen, kept = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept[doc] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return kept


def made_up_texts():
    rng = np.random.default_rng(8)
    word = lambda n: " ".join(rng.choice(["ab", "cé", "d", "\x00", "efg"], n))
    common, other = word(60), word(40)
    texts = {i: word(rng.integers(1, 60)) + (common[rng.integers(0, 30) :] if i % 3 else other) + word(rng.integers(1, 40)) for i in range(40)}
    return {**texts, 40: None, 41: "", 42: common, 43: common, 44: "x" * 900, 45: "x" * 99, 46: "ab" * 400, 47: common + common, 48: texts[3]}


@pytest.mark.parametrize("length, shard_bytes", [(100, 300_000), (30, 300_000), (100, 1_000), (30, 100)])
def test_matches_brute_force(spark, monkeypatch, length, shard_bytes):
    monkeypatch.setattr(rt, "SHARD_BYTES", shard_bytes)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, "kept", t) for i, t in texts.items()], "doc_id long, end string, text string").repartition(5)
    rows = rt.without_repeats(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == slow(texts, length)
    assert {r.end for r in rows} == {"kept"}


def test_one_passage_in_thousands_of_surroundings(spark, monkeypatch):
    monkeypatch.setattr(rt, "SHARD_BYTES", 20_000)
    checked = []
    bounded = rt._bounded

    def watched(*args):
        pieces, again = bounded(*args)
        checked.append(pieces.groupBy("anchor").agg({"part": "count"}).count())
        assert pieces.groupBy("anchor").agg(F.sum(F.length("part")).alias("bytes")).agg(F.max("bytes")).first()[0] <= 20_000
        return pieces, again

    monkeypatch.setattr(rt, "_bounded", watched)
    rng = np.random.default_rng(5)
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    passage = letters(180)
    texts = {i: letters(90) + passage[: 180 - i % 3] + letters(int(rng.integers(0, 90))) for i in range(3000)} | {3000: "long " + letters(400_000) + passage}
    rows = rt.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == slow(texts, 100)
    assert checked[0] > 1


def test_empty_table_and_repeated_rows(spark):
    assert rt.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "".join(map(chr, np.random.default_rng(6).integers(97, 123, 150)))
    rows = rt.without_repeats(spark.createDataFrame([(1, text), (1, text), (None, text[:120])], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 120), (1, 120)]

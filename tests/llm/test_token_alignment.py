import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidecast.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", None, "", " ", "  two  spaces \n\n\tand tabs ", "naïve café — ñandú \U0001f600\U0001f600", "<|endoftext|> <s> </s> <0x41> ▁",
    "The quick brown fox jumps over the lazy dog.", "1234567890" * 40, "nul \x00 byte", "word " * 3000, "ab́c   　x", "ﬁne ²", "\r\n",
]


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 7))
def test_overlaps_match_comparing_all_tokens(first, second, steps):
    a, b = (np.array(sorted(ends | {61}), np.int64) for ends in (first, second))
    links = [
        (i, j, bool(a[i] == b[j])) for i in range(len(a)) for j in range(len(b))
        if max(a[i - 1] if i else -1, b[j - 1] if j else -1) < min(a[i], b[j])
    ]
    assert sorted(zip(*(part.tolist() for part in T.overlaps(a, b, steps)), strict=True)) == sorted(links)


def tokens(text):
    """Ids and bytes of both tokenizers, from the first one's other file."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
    return a, b


def by_brute_force(texts):
    links, rows = {}, {}
    for number, text in enumerate(texts):
        a, b = tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            rows[number], links[number] = (0, 0, 0, ""), []
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append(list(zip([i for i, _ in side], [0, *ends], ends, strict=False)))
        links[number] = [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if max(s, u) < min(e, v)]
        groups, begin = [], 0
        for cut in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, _, e in side if begin < e <= cut) for side in spans))
            begin = cut
        rows[number] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    count = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return {
        number: (*rows[number][:3], len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), rows[number][3])
        for number, found in links.items()
    }


@pytest.mark.parametrize("block_bytes", [60, 1 << 22])
def test_documents_match_comparing_all_tokens(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(T, "BLOCK_BYTES", block_bytes)
    texts = [text if text is None else text[:2000] for text in TEXTS]
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, block int")
    found = T.Alignment(docs, RANKS, PIECES).documents().collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == by_brute_force(texts)
    assert len(found) == len(texts)


def test_empty_table_null_and_repeated_ids_and_a_long_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert T.Alignment(none, RANKS, PIECES).documents().collect() == []
    docs = spark.createDataFrame([(None, "a word"), (1, "a word"), (1, "a word"), (2, "long words " * 200_000)], "doc_id long, text string")
    rows = T.Alignment(docs, RANKS, PIECES).documents().orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [None, 1, 1, 2] and rows[0][1:] == rows[1][1:] == rows[2][1:]
    assert rows[3].n_groups > 400_000 and rows[3].n_links == rows[3].n_a + rows[3].n_b - rows[3].n_groups

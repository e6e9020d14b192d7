import hashlib
import os

import pytest

from tidecast.llm import byte_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    return byte_tokens.Codec(RANKS, byte_tokens.SPLIT_PATTERN)


def encoded(spark, texts, **sizes):
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = byte_tokens.decode(byte_tokens.encode(docs, RANKS, **sizes), RANKS).collect()
    assert len(rows) == len(texts)
    return {row.doc_id: (bytes(row.token_ids), bytes(row.decoded)) for row in rows}


def test_long_texts_give_the_same_ids_as_one_pass(spark, codec):
    texts = [
        None, "", " ", "It's  fine,\tisn't it?\n\n ", "ñandú été \U0001f600 don't",
        "word, and  more\t\twords\n" * 60, "word, and  more\t\twords\n" * 60, "a" * 700, "'s" * 300, " " * 500 + "x" + "\n" * 300, "12345 'll ** " * 50,
    ]
    found = encoded(spark, texts, chunk_chars=100, overlap_chars=20)
    for i, text in enumerate(texts):
        ids, decoded = found[i]
        assert ids == codec.texts.encode_to_numpy(text or "").astype("<u4").tobytes(), text
        assert decoded == (text or "").encode()


def test_white_space_longer_than_the_matcher_takes(spark):
    text = " " * 2_000_000 + "end"
    found = encoded(spark, [text])
    assert hashlib.sha256(found[0][1]).digest() == hashlib.sha256(text.encode()).digest()


def test_empty_table(spark):
    assert encoded(spark, []) == {}

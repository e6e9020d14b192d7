import os
import tempfile
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidecast.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "  ", "Hello\nWORLD, it's 42!\t\x01 a\x01b \x1e ", "́ é İ ΑΣ <|endoftext|>  x y", "one two three " * 40, "one two three " * 40, "\r\n\x85z",
         "don't. it's!! x'. 's. A.B,C.%%% .. 12. a1, ß!?", "İ. क़. é. ª%% a\x01."]


def expected(texts):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]


def test_read_back_what_was_written(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)][::-1], "doc_id long, text string, start int")
    encoded = token_files.encode(docs, PATH, end_id=1)
    ids = expected(TEXTS)
    for chunk_ids in (16, 1 << 17):
        folder = f"{tempfile.mkdtemp(prefix='run-')}/tokens"
        token_files.write_token_files(encoded, folder, chunk_ids=chunk_ids)
        rows = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
        starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])[:-1]])
        assert [tuple(r) for r in rows] == [(i, int(starts[i]), len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)]


def test_planes_round_trip():
    ids = np.random.default_rng(3).integers(0, 2**32, 1000, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids), len(ids)) == ids).all()


def test_known_words_are_forgotten_and_learned_again():
    encoder = token_files.WordEncoder(PATH)
    first = encoder.encode(["some words here"])[0].tolist()
    encoder.forget()
    assert encoder.encode(["some words here"])[0].tolist() == first


def test_empty_table_and_repeated_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.pack_documents(none, PATH, end_id=1).count() == 0
    same = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    rows = token_files.pack_documents(same, PATH, end_id=1).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (1, 2, 2), (1, 4, 2)]

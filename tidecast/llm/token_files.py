"""A compact on-disk form of token ids, with random access by chunk.

All ids of a corpus form one sequence in document order, cut into shards and
fixed-size chunks.  Each chunk's 32-bit ids are transposed into four byte planes
and every plane is compressed on its own: the high planes are nearly constant
and shrink to almost nothing, and the low ones compress better apart.

A token folder holds two Parquet tables:

``chunks``
    ``shard``, ``chunk``, ``first_id`` (position within the shard), ``n_ids``,
    ``planes`` (zstandard-compressed, lowest byte first) and ``pieces`` (the
    documents in the chunk in order, with where each piece begins in its document).
``index``
    ``shard``, ``start`` (ids of all shards before it) and ``n_ids``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.text_bytes import text_blocks, text_buffer
from tidecast.llm.worker_state import keep
from tidecast.session import fresh_dir, ship_package

CHUNK_IDS = 1 << 17
#: Ids of a shard, about; the number of shards follows from the corpus.
SHARD_IDS = 16_000_000
#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 1_400_000
#: A character that the tokenizer turns into one id of its own when white space surrounds it.
_SEPARATOR = "\x01"
#: Punctuation that the tokenizer never joins with a letter before it.
_ENDINGS = ".,;:!?*%&$#"

CHUNK_SCHEMA = "shard int, chunk long, first_id long, n_ids long, planes array<binary>, pieces array<struct<doc_id: long, row: long, begin: long, n_ids: long, n_tokens: long>>"


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, remembering the ids of words.

    For tokenizers that never join characters across white space: the words
    between spaces and line breaks are then encoded alike wherever they stand.  Nor
    may they join a letter with the punctuation after it.  A
    tokenizer that lower-cases its input gets A-Z lower-cased at once, which leaves
    fewer words to remember.
    Words not met before go through the tokenizer many at a time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.lower = self.tokenizer.encode("AZ", add_special_tokens=False).ids == self.tokenizer.encode("az", add_special_tokens=False).ids
        self.separator = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        assert len(self.separator) == 1, "the tokenizer has no single id for the separator"
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.lengths = np.zeros(1, np.int64)

    def learn(self, words: set[str]) -> None:
        """Encode words not met before; those with punctuation after a letter are put together from both parts."""
        stems = {word: stem for word in words if (stem := word.rstrip(_ENDINGS)) != word and stem and stem[-1].isalpha() and stem[-1] < "\u0100"}
        endings = [word[len(stem) :] for word, stem in stems.items()]
        self.learn_whole([word for word in {*(words - stems.keys()), *stems.values(), *endings} if word not in self.known])
        parts = np.fromiter(map(self.known.__getitem__, chain.from_iterable(zip(stems.values(), endings, strict=True))), np.int64)
        ids, lengths = self.ids_of(parts)
        self.add([*stems], ids, lengths.reshape(-1, 2).sum(axis=1))

    def learn_whole(self, words: list[str]) -> None:
        plain = [word for word in words if _SEPARATOR not in word]
        texts = [f" {_SEPARATOR} ".join([*plain[i : i + 500], ""]) for i in range(0, len(plain), 500)]
        found = [np.array(made.ids, np.uint32) for made in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        odd = [word for word in words if _SEPARATOR in word]
        odd_ids = [np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32) for word in odd]
        flat = np.concatenate([*found, np.empty(0, np.uint32)])
        marks = flat == self.separator[0]
        assert int(marks.sum()) == len(plain)
        counts = np.diff(np.flatnonzero(marks) - np.arange(len(plain)), prepend=0)
        self.add([*plain, *odd], np.concatenate([flat[~marks], *odd_ids]), np.concatenate([counts, [len(ids) for ids in odd_ids]]).astype(np.int64))

    def add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ends = np.cumsum(self.lengths)

    def ids_of(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after another, and the number of ids of each."""
        lengths = self.lengths[order]
        begins = np.cumsum(lengths) - lengths
        return self.ids[np.arange(int(lengths.sum())) + np.repeat(self.ends[order] - lengths - begins, lengths)], lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        if self.lower:
            texts = [text.encode().lower().decode() for text in texts]  # of bytes, this changes A-Z only
        of_text = [text.replace("\n", " ").split(" ") for text in texts]
        words = [*chain.from_iterable(of_text)]
        order = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = {words[i] for i in np.flatnonzero(order < 0).tolist()}
        if new and len(self.known) + len(new) > KNOWN_WORDS:
            self.forget()
            order[:] = -1
            new = {*words} - {""}
        if new:
            self.learn(new)
            unknown = np.flatnonzero(order < 0)
            order[unknown] = [self.known[words[i]] for i in unknown.tolist()]
        ids, lengths = self.ids_of(order)
        ends = np.cumsum([0, *map(len, of_text)])
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends])


def encode(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of each whole ``text``, with ``end_id`` after it.

    Ids are little-endian, of 2 bytes if the vocabulary allows and else of 4.  A
    null text counts as empty and has the end id only.
    """
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep(("word encoder", tokenizer_path), lambda: WordEncoder(tokenizer_path))
        for batch in found:
            for first, last, _, _ in text_blocks(*text_buffer(batch.column(1)), size=1 << 22):
                part = batch.slice(first, last - first)
                ids, counts = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(f"<u{encoder.width}")
                ends = encoder.width * np.cumsum(counts + 1)
                data = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts + 1, pa.int64()), data], ["doc_id", "n_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, n_tokens long, token_ids binary")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of the ids, each compressed, lowest byte first."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(plane.tobytes()) for plane in np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    import zstandard

    unpack = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpack.decompress(plane, max_output_size=max(n_ids, 1)), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(rows).T).view("<u4").ravel()


def write_token_files(encoded: DataFrame, folder: str, chunk_ids: int = CHUNK_IDS, shard_ids: int = SHARD_IDS) -> None:
    """Write encoded documents to a new token folder in ascending ``doc_id`` order.

    Documents are dealt to shards by ranges of ``doc_id``, so each task holds one
    shard's rows sorted by Spark and one open chunk.  A null ``doc_id`` comes
    first.  Repeated ids stay separate documents, ordered by their tokens.
    """
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, number, written, held, kept, row = TaskContext.get().partitionId(), 0, 0, 0, [], 0
        pieces: list[dict] = []

        def chunk(ids: np.ndarray) -> pa.RecordBatch:
            record = {"shard": shard, "chunk": number, "first_id": written, "n_ids": len(ids), "planes": to_planes(ids), "pieces": pieces}
            return pa.RecordBatch.from_pylist([record], arrow_schema)

        for batch in found:
            for doc_id, n_tokens, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                ids, begin = np.frombuffer(data.as_buffer(), "<u4" if len(data.as_buffer()) == 4 * n_tokens else "<u2"), 0
                while begin < n_tokens:
                    taken = min(n_tokens - begin, chunk_ids - held)
                    pieces.append({"doc_id": doc_id, "row": row, "begin": begin, "n_ids": taken, "n_tokens": n_tokens})
                    kept.append(ids[begin : begin + taken])
                    begin, held = begin + taken, held + taken
                    if held == chunk_ids:
                        yield chunk(np.concatenate(kept))
                        number, written, held, kept, pieces = number + 1, written + held, 0, [], []
                row += 1
        if held:
            yield chunk(np.concatenate(kept))

    piece = pa.struct([("doc_id", pa.int64()), ("row", pa.int64()), ("begin", pa.int64()), ("n_ids", pa.int64()), ("n_tokens", pa.int64())])
    arrow_schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())), ("pieces", pa.list_(piece))])
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    shards = max(int(total // shard_ids) + 1, encoded.sparkSession.sparkContext.defaultParallelism)
    chunks = (
        encoded.withColumn("order", F.crc32("token_ids")).repartitionByRange(shards, "doc_id", "order")
        .sortWithinPartitions("doc_id", "order").drop("order").mapInArrow(batches, CHUNK_SCHEMA)
    )
    chunks.write.option("compression", "uncompressed").parquet(f"{folder}/chunks")
    sizes = encoded.sparkSession.read.schema(CHUNK_SCHEMA).parquet(f"{folder}/chunks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")  # one row per shard
    sizes.select("shard", before.alias("start"), "n_ids").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Chunks are decoded in any order and by any number of tasks.  The checksum of a
    document within one chunk is taken there; only the pieces of documents that
    cross a chunk's end are brought together.
    """
    ship_package()
    out = pa.schema([("shard", pa.int32()), ("row", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()), ("begin", pa.int64()), ("n_tokens", pa.int64()), ("crc", pa.int64()), ("part", pa.binary())])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in found:
            for i in range(batch.num_rows):
                record = batch.slice(i, 1).to_pylist()[0]
                data, at, rows = memoryview(from_planes(record["planes"], record["n_ids"]).tobytes()), 0, []
                for piece in record["pieces"]:
                    ids = data[4 * at : 4 * (at + piece["n_ids"])]
                    whole = piece["n_ids"] == piece["n_tokens"]
                    rows.append({
                        "shard": record["shard"], "row": piece["row"], "doc_id": piece["doc_id"], "at": record["first_id"] + at - piece["begin"], "begin": piece["begin"],
                        "n_tokens": piece["n_tokens"], "crc": zlib.crc32(ids) if whole else None, "part": None if whole else bytes(ids),
                    })
                    at += piece["n_ids"]
                yield pa.RecordBatch.from_pylist(rows, out)

    pieces = spark.read.schema(CHUNK_SCHEMA).parquet(f"{folder}/chunks").mapInArrow(
        batches, "shard int, row long, doc_id long, at long, begin long, n_tokens long, crc long, part binary"
    )
    cut = F.sort_array(F.collect_list(F.when(F.col("part").isNotNull(), F.struct("begin", F.hex("part").alias("part")))))
    docs = pieces.groupBy("shard", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("at").alias("at"), F.first("n_tokens").alias("n_tokens"), F.max("crc").alias("crc"), cut.alias("cut")
    )
    index = spark.read.schema("shard int, start long, n_ids long").parquet(f"{folder}/index")
    return docs.join(index.select("shard", F.col("start").alias("shard_start")), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens",
        F.coalesce("crc", F.crc32(F.unhex(F.array_join(F.col("cut")["part"], "")))).alias("ids_crc32"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode documents, write a token folder in the shared folder and read it back."""
    spark = docs.sparkSession
    encoded_dir, folder = fresh_dir(spark, "encoded"), fresh_dir(spark, "tokens")
    encode(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(encoded_dir)
    write_token_files(spark.read.schema("doc_id long, n_tokens long, token_ids binary").parquet(encoded_dir), folder)
    return read_token_files(spark, folder)

"""Byte-level BPE encoding and decoding of whole texts.

Texts of up to ``CHUNK_CHARS`` characters are encoded where they are.  A longer
text is cut into overlapping chunks that different tasks pre-tokenise.  Where two
neighbouring chunks agree on a pre-token boundary inside their overlap, the text
is cut; the pieces between the cuts are encoded in parallel and their ids joined.
The result equals encoding the text in one go.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tidecast.llm.text_bytes import text_blocks, text_buffer
from tidecast.llm.worker_state import keep
from tidecast.session import ship_package

#: Split pattern of the byte-level vocabularies: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
#: The encoder's own matcher gives up on white space far longer than this; such texts are split outside it.
LONG_SPACE = 10_000


class Codec:
    """A file of byte-level BPE ranks with its encoder."""

    def __init__(self, ranks_path: str, pattern: str):
        import regex
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.texts = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.words = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)
        self.long_space = regex.compile(r"\s{%d}" % LONG_SPACE)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if len(text) >= LONG_SPACE and self.long_space.search(text):
            return b"".join(self.words.encode_to_numpy(word).astype("<u4").tobytes() for word in self.pattern.findall(text))
        return self.texts.encode_to_numpy(text).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return self.texts.decode_bytes(np.frombuffer(ids, "<u4").tolist())

    def cuts(self, text: str) -> list[int]:
        """Pre-token boundaries between a word and white space.

        No pre-token holds white space after another character, and none looks
        back, so a text may be cut there without changing any pre-token.
        """
        ends = (match.end() for match in self.pattern.finditer(text))
        return [end for end in ends if 0 < end < len(text) and text[end].isspace() and not text[end - 1].isspace()]


def codec(ranks_path: str, pattern: str) -> Codec:
    """The codec kept by this worker process."""
    return keep(("byte-level codec", ranks_path, pattern), lambda: Codec(ranks_path, pattern))


def _with_binary(df: DataFrame, source: str, name: str, convert) -> DataFrame:
    """Add the binary column ``name``: ``convert`` of each value of ``source``, worked on in blocks of bounded size."""
    df = df.drop(name)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            values = batch.column(batch.schema.get_field_index(source))
            for first, last, _, _ in text_blocks(*text_buffer(values)):
                part = batch.slice(first, last - first)
                made = pa.array([convert(value) for value in values.slice(first, last - first).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, name])

    return df.mapInArrow(batches, StructType([*df.schema.fields]).add(name, BinaryType()))


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``token_ids``: the ids of each row's whole ``text`` as little-endian unsigned 32-bit integers.

    ``ranks_path`` is readable under the same path on every machine.  A null text
    counts as empty and has no ids.  Repeated rows stay repeated; all other
    columns are kept, and an existing ``token_ids`` is replaced.
    """
    ship_package()
    docs = docs.drop("token_ids", "_text_key")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = _with_binary(docs.where(~is_long), "text", "token_ids", lambda text: codec(ranks_path, pattern).encode(text or ""))
    long = docs.where(is_long).withColumn("_text_key", F.sha2("text", 256))
    ids = _encode_long(long.select("_text_key", "text").dropDuplicates(["_text_key"]), ranks_path, pattern, chunk_chars, overlap_chars)
    return short.unionByName(long.join(ids, "_text_key").drop("_text_key"))


def _encode_long(texts: DataFrame, ranks_path: str, pattern: str, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """``_text_key`` and ``token_ids`` of distinct long texts."""

    def chunks(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for row in batch.to_pylist():
                for number, start in enumerate(range(0, len(row["text"]), chunk_chars)):
                    yield pa.RecordBatch.from_pylist([{"_text_key": row["_text_key"], "chunk": number, "part": row["text"][start : start + chunk_chars + overlap_chars]}])

    def overlaps(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for row in batch.to_pylist():
                start = row["chunk"] * chunk_chars
                cuts = [cut + start for cut in codec(ranks_path, pattern).cuts(row["part"])]
                head = [cut for cut in cuts if cut < start + overlap_chars]
                tail = [cut for cut in cuts if cut >= start + chunk_chars]
                yield pa.RecordBatch.from_pylist(
                    [{"_text_key": row["_text_key"], "border": row["chunk"], "cuts": head}, {"_text_key": row["_text_key"], "border": row["chunk"] + 1, "cuts": tail}],
                    pa.schema([("_text_key", pa.string()), ("border", pa.int32()), ("cuts", pa.list_(pa.int64()))]),
                )

    def pieces(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for row in batch.to_pylist():
                ends = [*sorted(row["cuts"] or ()), len(row["text"])]
                for number, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                    yield pa.RecordBatch.from_pylist([{"_text_key": row["_text_key"], "piece": number, "part": row["text"][start:end]}])

    parts = texts.mapInArrow(chunks, "_text_key string, chunk long, part string").repartition("_text_key", "chunk")
    agreed = (
        parts.mapInArrow(overlaps, "_text_key string, border int, cuts array<long>")
        .groupBy("_text_key", "border").agg(F.collect_list("cuts").alias("sides"))
        .where(F.size("sides") == 2)
        .select("_text_key", F.array_min(F.array_intersect(F.col("sides")[0], F.col("sides")[1])).alias("cut"))
        .groupBy("_text_key").agg(F.collect_set("cut").alias("cuts"))
    )
    encoded = _with_binary(
        texts.join(agreed, "_text_key", "left").mapInArrow(pieces, "_text_key string, piece long, part string").repartition("_text_key", "piece"),
        "part", "ids", lambda part: codec(ranks_path, pattern).encode(part),
    )
    in_order = F.sort_array(F.collect_list(F.struct("piece", F.hex("ids").alias("ids"))))
    return encoded.groupBy("_text_key").agg(F.unhex(F.array_join(in_order["ids"], "")).alias("token_ids"))


def decode(encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``: the joined bytes of each row's ``token_ids``; null ids count as none."""
    ship_package()
    return _with_binary(encoded, "token_ids", "decoded", lambda ids: codec(ranks_path, pattern).decode(ids or b""))

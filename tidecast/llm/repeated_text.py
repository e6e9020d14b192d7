"""Removal of long byte strings that occurred before, with suffix arrays.

Every string of ``length`` bytes has an anchor, the smallest hash among its short
substrings, so all copies of a string meet under one anchor.  The bytes around an
anchor form a segment.  A segment that occurred before is removed as a whole.
Segments that share an anchor but differ, at the ends of copied passages, go to
shards whose suffix arrays show which of their strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.suffix_array import permuted_common_prefixes, suffix_array
from tidecast.llm.text_bytes import text_blocks, text_buffer
from tidecast.llm.worker_state import keep
from tidecast.session import fresh_dir, ship_package

LENGTH = 100
#: Bytes of an anchor.
GRAM = 40
#: Bytes of segments that share an anchor, at most, before they are split; a suffix array holds up to twice as many.
SHARD_BYTES = 300_000

_random = np.random.default_rng(99)
_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
SPANS = "kind int, anchor long, doc long, begin long, end long"
#: Pieces of text around an anchor, which begins at ``place`` (-1: not looked up yet) and lies ``low`` to ``high`` bytes after the start of each string.
PIECES = "anchor long, doc long, begin long, part binary, place int, low int, high int"


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2^64."""
    size = 1 << max(20, (size - 1).bit_length())

    def build() -> tuple[np.ndarray, np.ndarray]:
        factors = np.full((2, size), 1, np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        return tuple(np.multiply.accumulate(factors, axis=1))

    return keep(("powers", size), build) if size == 1 << 20 else build()


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position on."""
    hashes, size, base = _VALUE[data], 1, _BASE
    parts = []
    while size <= gram:
        parts.append((size, hashes, base))
        hashes, size, base = hashes[:-size] * np.uint64(base) + hashes[size:], 2 * size, base * base % (1 << 64)
    whole, covered = None, 0
    for size, part, base in reversed(parts):
        if covered + size <= gram:
            whole = part if whole is None else whole[: len(part) - covered] * np.uint64(base) + part[covered : covered + len(whole)]
            covered += size
    whole = whole ^ (whole >> np.uint64(32))
    return whole * np.uint64(0xD6E8FEB86659FD93)


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The segments of each text: text number, begin, end, hash of the anchor and hash of the bytes.

    Each string of ``length`` bytes lies in exactly one segment, and equal
    strings lie in segments with equal anchors.
    """
    gram = min(GRAM, length)
    none = (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    if len(data) < length or np.diff(offsets).max() < length:
        return none
    values, whole = _VALUE[data], gram_hashes(data, gram)
    mask = np.uint64((1 << len(whole).bit_length()) - 1)
    least, size, choices = (whole & ~mask) | np.arange(len(whole), dtype=np.uint64), 1, length - gram + 1
    while 2 * size <= choices:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < choices:
        least = np.minimum(least[: len(least) - (choices - size)], least[choices - size :])
    anchor = (least & mask).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    valid = starts + length <= offsets[text + 1]
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
    edge = np.flatnonzero(change)
    begin, end = edge[:-1], edge[1:]
    begin, end = begin[valid[begin]], end[valid[edge[:-1]]] - 1 + length
    forward, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * forward[: len(data)], out=total[1:])
    content = (total[end] - total[begin]) * inverse[begin]
    return text[begin], begin - offsets[text[begin]], end - offsets[text[begin]], whole[anchor[begin]], content ^ (content >> np.uint64(30))


def joined(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans sorted by document and begin, with those that overlap or touch made one."""
    if not len(doc):
        return doc, begin, end
    order = np.lexsort((begin, doc))
    doc, begin, end = doc[order], begin[order], end[order]
    group = np.concatenate([[0], np.cumsum(doc[1:] != doc[:-1])])
    shift = int(end.max()) + 1
    furthest = np.maximum.accumulate(end + group * shift) - group * shift
    first = np.concatenate([[True], (doc[1:] != doc[:-1]) | (begin[1:] > furthest[:-1])])
    return doc[first], begin[first], furthest[np.append(np.flatnonzero(first)[1:], len(doc)) - 1]


def repeats_in_shard(parts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that occurred before: part number, first and last start.  Parts come in the order of their place in the corpus."""
    sizes = np.array([len(part) for part in parts], np.int64)
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8).astype(np.uint16) + np.uint16(1)  # no UTF-8 text has this byte
    text = np.append(text, np.uint16(0))
    order = suffix_array(text, length)
    common = permuted_common_prefixes(text, order, length)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    part = np.repeat(np.arange(len(parts)), sizes + 1)
    whole = np.zeros(len(text), bool)
    whole[:-1] = np.arange(len(part)) + length <= (first + sizes)[part]
    groups = np.flatnonzero(common[order] < length)
    earliest = np.empty(len(text), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    starts = np.flatnonzero(whole & (earliest < np.arange(len(text))))
    if not len(starts):
        return starts, starts, starts
    new = np.concatenate([[True], (np.diff(starts) > 1) | (part[starts[1:]] != part[starts[:-1]])])
    heads, tails = starts[new], starts[np.append(new[1:], True)]
    return part[heads], heads - first[part[heads]], tails - first[part[heads]]


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """All segments (kind 0), and the spans of those that a batch of documents repeats itself (kind 1)."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            data, offsets = text_buffer(batch.column(1).take(pa.array(order)))
            rows = [(ids[order[text + first]], begin, end, anchor, content) for first, _, part, places in text_blocks(data, offsets) for text, begin, end, anchor, content in [segments(part, places, length)]]
            if not rows:
                continue
            doc, begin, end, anchor, content = map(np.concatenate, zip(*rows, strict=True))
            if not len(doc):  # only short texts
                continue
            both = anchor * np.uint64(3) + content
            order = np.argsort(both, kind="stable")
            first = np.concatenate([[True], both[order[1:]] != both[order[:-1]]])
            head = order[first][np.cumsum(first) - 1]
            new, again = np.zeros(len(order), bool), np.zeros(len(order), bool)
            new[order] = first
            again[order] = ~first & ((doc[order] != doc[head]) | (begin[order] != begin[head]))
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(int(new.sum()), np.int32)), *(pa.array(x) for x in (anchor[new].view(np.int64), content[new].view(np.int64), doc[new], begin[new], end[new]))], names)
            doc, begin, end = joined(doc[again], begin[again], end[again])
            spread = (doc * 31 + begin) * 0x1E3779B97F4A7C15
            yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(doc), np.int32)), *(pa.array(x) for x in (spread, np.zeros(len(doc), np.int64), doc, begin, end))], names)

    names = ["kind", "anchor", "content", "doc", "begin", "end"]
    return docs.mapInArrow(batches, "kind int, anchor long, content long, doc long, begin long, end long")


def _compared(rows: DataFrame) -> DataFrame:
    """Spans of segments that occurred before (kind 1), and segments that share an anchor with a different one (kind 2).

    Rows arrive sorted by anchor, content and place and are passed through; only
    the last segment is remembered from batch to batch.
    """

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # last row of the batches before, and whether its content's first row still waits for a different one
        for batch in found:
            kind, anchor, content, doc, begin, end = (column.to_numpy() for column in batch.columns)
            ready = kind == 1
            yield made(1, anchor[ready], doc[ready], begin[ready], end[ready])
            columns = [column[~ready] for column in (anchor, content, doc, begin, end)]
            if held is not None:
                columns = [np.concatenate([[old], column]) for old, column in zip(held, columns, strict=True)]
            anchor, content, doc, begin, end = columns
            if not len(anchor):
                continue
            new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
            first = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
            heads = np.flatnonzero(first)
            head = heads[np.cumsum(first) - 1]
            again = ~first & ((doc != doc[head]) | (begin != begin[head]))
            differs = np.zeros(len(heads), bool)
            same = ~new_anchor[heads[1:]]
            differs[1:] |= same
            differs[:-1] |= same
            if held is not None and waits is False:
                differs[0] = False  # sent before
            edge = heads[differs]
            yield made(1, anchor[again], doc[again], begin[again], end[again])
            yield made(2, anchor[edge], doc[edge], begin[edge], end[edge])
            last = heads[-1]
            waits = not differs[-1] and not (held is not None and last == 0 and waits is False)
            held = [column[last] for column in columns]

    def made(kind: int, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), kind, np.int32)), *map(pa.array, columns)], ["kind", "anchor", "doc", "begin", "end"])

    return rows.mapInArrow(batches, SPANS)


def _in_shards(segments_found: DataFrame, length: int) -> DataFrame:
    """Spans of strings that repeat among differing segments (``anchor``, ``doc``, ``begin``, ``part``), which come sorted by anchor."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(set(rows))  # a document that comes in several rows counts once
        part, first, last = repeats_in_shard([row[2] for row in rows], length)
        doc, begin = np.array([row[0] for row in rows], np.int64)[part], np.array([row[1] for row in rows], np.int64)[part]
        doc, begin, end = joined(doc, begin + first, begin + last + length)
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin), pa.array(end)], ["doc", "begin", "end"])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, anchor = [], 0, None
        for batch in found:
            for now, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now != anchor and size > SHARD_BYTES:
                    yield solve(rows)
                    rows, size = [], 0
                anchor, size = now, size + len(row[2])
                rows.append(tuple(row))
        if rows:
            yield solve(rows)

    return segments_found.mapInArrow(batches, "doc long, begin long, end long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc``, ``begin`` and ``end`` of byte spans in ``docs`` (``doc``, ``text``) whose strings of ``length`` bytes occurred before; spans may overlap."""
    spark = docs.sparkSession
    ship_package()
    path = fresh_dir(spark, "segments")
    by_anchor = _anchored(docs, length).repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "begin")
    _compared(by_anchor).write.partitionBy("kind").parquet(path)
    found = spark.read.schema(SPANS).parquet(path)
    of_doc = found.where("kind = 2").groupBy("doc").agg(F.collect_list(F.struct("anchor", "begin", "end")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "doc", "begin", "part"]
        for batch in batches:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(1))):
                rows = [
                    (one["anchor"], doc, one["begin"], data[offsets[i] + one["begin"] : offsets[i] + one["end"]].tobytes())
                    for i, (doc, wanted) in enumerate(zip(batch.column(0)[first:last].to_pylist(), batch.column(2)[first:last].to_pylist(), strict=True)) for one in wanted
                ]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names)

    parts = docs.join(of_doc, "doc").select("doc", "text", "wanted").mapInArrow(cut, "anchor long, doc long, begin long, part binary")
    parts = parts.select("*", F.lit(-1).alias("place"), F.lit(0).alias("low"), F.lit(length - min(GRAM, length)).alias("high"))
    parts.write.parquet(f"{path}-parts")
    small, again = _bounded(spark.read.schema(PIECES).parquet(f"{path}-parts"), path, length)
    by_anchor = small.select("anchor", "doc", "begin", "part").repartition("anchor").sortWithinPartitions("anchor")
    return found.where("kind = 1").select("doc", "begin", "end").unionAll(_in_shards(by_anchor, length)).unionAll(again)


def _halves(pieces: DataFrame, length: int) -> DataFrame:
    """Each piece in two: strings with the anchor in the nearer and in the further half of its places.

    All strings of a half hold the same bytes around the anchor, and these become
    part of its new anchor.  Equal strings stay together.
    """
    gram = min(GRAM, length)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in found:
            data, offsets = text_buffer(batch.column(3))
            places, made = batch.column(4).to_numpy(), []
            if len(places) and places[0] < 0:  # the anchor is the first one in the part with its hash
                hashes = gram_hashes(data, gram).view(np.int64)
                same = np.flatnonzero(hashes == np.repeat(batch.column(0).to_numpy(), np.diff(offsets))[: len(hashes)])
                places = same[np.searchsorted(same, offsets[:-1])] - offsets[:-1]
            for row, place in zip(batch.to_pylist(), places.tolist(), strict=True):
                part, middle = row["part"], (row["low"] + row["high"]) // 2
                for low, high in ((row["low"], middle), (middle + 1, row["high"])):
                    start, last = max(0, place - high), min(len(part) - length, place - low)
                    if low <= high and start <= last:
                        shared = blake2b(part[place - low : place - high + length], digest_size=8, key=b"%d %d" % (row["anchor"], low)).digest()
                        made.append((int.from_bytes(shared, "little", signed=True), row["doc"], row["begin"] + start, part[start : last + length], place - start, low, high))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*made, strict=True) if made else [()] * 7, kinds, strict=True)], batch.schema.names)

    return pieces.mapInArrow(batches, PIECES)


def _bounded(pieces: DataFrame, folder: str, length: int) -> tuple[DataFrame, DataFrame]:
    """Pieces of which no more than ``SHARD_BYTES`` share an anchor, and spans of those that occurred before as a whole.

    A passage that many documents share has its anchors in as many surroundings.
    Such anchors are split in halves until their distinct pieces fit; where only one
    place of the anchor is left, all pieces are equal and one remains.
    """
    spark, small, again = pieces.sparkSession, [], []
    place = F.struct("doc", "begin")
    while True:
        large = pieces.groupBy("anchor").agg(F.sum(F.length("part")).alias("bytes")).where(F.col("bytes") > SHARD_BYTES).select("anchor")
        # At most one anchor for every SHARD_BYTES of pieces.
        large.write.parquet(f"{folder}-large-{len(again)}")
        large = spark.read.schema("anchor long").parquet(f"{folder}-large-{len(again)}")
        if large.isEmpty():
            break
        small.append(pieces.join(large, "anchor", "left_anti"))
        _halves(pieces.join(large, "anchor").select(pieces.columns), length).write.parquet(f"{folder}-halves-{len(again)}")
        halves = spark.read.schema(PIECES).parquet(f"{folder}-halves-{len(again)}")
        first = halves.groupBy("anchor", "part", "place", "low", "high").agg(F.min(place).alias("first"))
        first.select("anchor", "first.doc", "first.begin", "part", "place", "low", "high").write.parquet(f"{folder}-pieces-{len(again)}")
        pieces = spark.read.schema(PIECES).parquet(f"{folder}-pieces-{len(again)}")
        firsts = pieces.select("anchor", "part", F.col("doc").alias("_doc"), F.col("begin").alias("_begin"))
        copies = halves.join(firsts, ["anchor", "part"]).where("doc != _doc or begin != _begin")
        again.append(copies.select("doc", "begin", (F.col("begin") + F.length("part")).alias("end")))
    none = spark.createDataFrame([], "doc long, begin long, end long")
    return reduce(DataFrame.unionByName, [*small, pieces]), reduce(DataFrame.unionAll, again, none)


def _whole(stays: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``stays`` without the bytes of UTF-8 characters of which another byte goes."""
    character = np.cumsum((data & 0xC0) != 0x80)
    cut = np.zeros(len(data) + 1, bool)
    cut[character[~stays]] = True
    return stays & ~cut[character]


def without_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of ``text``), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    Each byte goes that a string of ``length`` bytes covers which also starts
    earlier: in a document with a smaller ``doc_id`` or before in the same one.
    Strings never cross documents and are judged on the texts as given.  A null
    text counts as empty, a null ``doc_id`` as smaller than all others.  With
    ``whole_characters``, ``kept`` also loses the rest of characters that were cut; the
    counts stay as they are.  Rows with
    the same ``doc_id`` and text are one document, and each gets its result.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans").withColumn("_doc", F.coalesce("doc_id", F.lit(-(2**63))))
    spans = repeated_spans(docs.select(F.col("_doc").alias("doc"), "text"), length)
    by_doc = spans.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))
    together = docs.join(by_doc, "_doc", "left").drop("_doc")
    schema = docs.drop("_doc").withColumns({"kept": F.lit(b""), "n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long")}).schema

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(batch.schema.get_field_index("text")))):
                part = batch.slice(first, last - first)
                spans = part.column(part.num_columns - 1)
                flat, counts = spans.flatten(), np.diff(spans.fill_null([]).offsets.to_numpy()) if spans.null_count else np.diff(spans.offsets.to_numpy())
                size = np.diff(offsets)
                text = np.repeat(np.arange(last - first), counts)
                begin, end = (flat.field(i).to_numpy() for i in range(2))
                text, begin, end = joined(text, np.minimum(begin, size[text]), np.minimum(end, size[text]))
                change = np.zeros(len(data) + 1, np.int8)
                np.add.at(change, begin + offsets[text], 1)
                np.add.at(change, end + offsets[text], -1)
                stays = np.cumsum(change[:-1]) == 0
                stays = _whole(stays, data) if whole_characters else stays
                left, removed = data[stays], np.bincount(text, end - begin, last - first).astype(np.int64)
                edges = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(left))])
                numbers = [pa.array(x.astype(np.int64)) for x in (size, removed, np.bincount(text, minlength=last - first))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], kept, *numbers], schema.names)

    return together.mapInArrow(batches, schema)

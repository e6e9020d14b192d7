"""Near-duplicate texts by SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits.  Fingerprints within a
few bits of each other are found with a hierarchical index over codes in Gray
order, built per partition: neighbours in that order share most bits, so upper
nodes hold the bits that all codes below share, and a search drops a whole group
as soon as the differences added up on the way down exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components, merge_labels
from tidecast.llm.text_bytes import text_blocks, text_buffer
from tidecast.session import fresh_dir, shared_dir, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
#: Leading bits of the Gray order that codes below a node share, from the upper nodes to the codes.
LEVELS = (16, 24, 32, 40, 48, 64)
#: Pairs of a code and a node that a search holds at once.
FRONTIER = 1 << 21
#: Codes with one key that a task searches together; larger groups are keyed by further bits.
GROUP_CODES = 20_000


def fingerprint_texts(texts: list[bytes], words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit fingerprint per UTF-8 text: the majority of each bit over the XXH64 of its shingles."""
    import xxhash

    digest, found, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.lower().split()
        whole = len(words) <= words_each
        shingles = [b" ".join(words)] if whole and words else [] if whole else map(b" ".join, zip(*(words[i:] for i in range(words_each)), strict=False))
        before = len(found)
        found.extend([digest(shingle, _SEED) for shingle in shingles])
        counts.append(len(found) - before)
    counts, prints = np.array(counts, np.int64), np.zeros(len(texts), "<u8")
    filled = counts > 0
    if filled.any():
        bits = np.unpackbits(np.array(found, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, (np.cumsum(counts) - counts)[filled], axis=0, dtype=np.int32)
        prints[filled] = np.packbits(2 * votes > counts[filled, None], axis=1, bitorder="little").view("<u8").ravel()
    return prints


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``code``, the signed 64-bit form of the fingerprint of each whole ``text``.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text with fewer words than a shingle is one shingle; a null
    text or one without words has the code zero.
    """
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(1))):
                texts = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
                codes = fingerprint_texts(texts, words_each).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(codes)], ["doc_id", "code"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the sequence where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Distinct 64-bit codes sorted by Gray rank, with the bits shared below each node factored out."""

    def __init__(self, codes: np.ndarray, levels: tuple[int, ...] = LEVELS):
        rank = gray_rank(codes)
        self.order = np.argsort(rank)
        self.codes, rank = codes[self.order], rank[self.order]
        self.masks, self.patterns, self.children = [], [], []
        above, parent = np.zeros(1, np.uint64), np.zeros(len(codes), np.int64)
        starts_above = np.zeros(1, np.int64)
        for level, bits in enumerate(levels):
            prefix = rank >> np.uint64(64 - bits)
            starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
            shared = np.bitwise_and.reduceat(self.codes, starts)
            mask = ~(np.bitwise_or.reduceat(self.codes, starts) ^ shared)
            self.masks.append(mask & ~above[parent[starts]] if level else mask)
            self.patterns.append(shared)
            self.children.append(np.searchsorted(starts, np.append(starts_above, len(codes))))
            node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
            above, parent, starts_above = mask, node, starts
            if level == 0:
                self.top = node

    def pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of codes (as given) under one top node that differ in at most ``max_bits`` bits, in parts."""
        sizes = np.bincount(self.top)
        cost = np.cumsum(sizes[self.top])
        queries = np.flatnonzero(sizes[self.top] > 1)
        cuts = np.flatnonzero(np.diff(cost[queries] // FRONTIER)) + 1 if len(queries) else []
        for part in np.split(queries, cuts):
            query, node = part, self.top[part]
            differing = np.bitwise_count((self.codes[query] ^ self.patterns[0][node]) & self.masks[0][node]).astype(np.int64)
            for level in range(1, len(self.masks)):
                first, last = self.children[level][node], self.children[level][node + 1]
                fan = last - first
                child = np.arange(int(fan.sum())) - np.repeat(np.cumsum(fan) - fan - first, fan)
                query, differing = np.repeat(query, fan), np.repeat(differing, fan)
                differing = differing + np.bitwise_count((self.codes[query] ^ self.patterns[level][child]) & self.masks[level][child])
                near = differing <= max_bits
                query, node, differing = query[near], child[near], differing[near]
            ahead = query < node
            yield self.order[query[ahead]], self.order[node[ahead]]


def _searchable(codes: DataFrame, group_codes: int) -> DataFrame:
    """``turn``, ``key`` and ``code``: codes that may be within three bits share a key.

    Of four blocks of bits at least one is equal.  Groups larger than
    ``group_codes`` are keyed again by a quarter of their other bits.
    """
    blocks = F.explode(F.array(*[F.lit(16 * i) for i in range(4)]))
    keyed = codes.select("code", blocks.alias("turn")).withColumn("turned", F.expr("shiftleft(code, turn) | shiftrightunsigned(code, 64 - turn)"))
    keyed = keyed.withColumn("turned", F.when(F.col("turn") == 0, F.col("code")).otherwise(F.col("turned")))
    keyed = keyed.select("code", "turn", F.shiftrightunsigned("turned", 48).alias("key"), F.lit(0).cast("long").alias("more"), "turned")
    large = keyed.groupBy("turn", "key").count().where(F.col("count") > group_codes).drop("count")
    found = keyed.join(large.withColumn("large", F.lit(True)), ["turn", "key"], "left")
    within = F.when(F.col("large"), F.array(*[F.struct(F.lit(i).cast("long").alias("part"), F.expr(f"shiftrightunsigned(turned, {36 - 12 * i}) & 4095").alias("bits")) for i in range(4)]))
    none = F.array(F.struct(F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("bits")))
    found = found.withColumn("more", F.explode(F.coalesce(within, none)))
    return found.select("code", "turn", "key", (F.col("more.part") * 4096 + F.col("more.bits")).alias("more"))


def link_codes(codes: DataFrame, max_bits: int = MAX_BITS, group_codes: int = GROUP_CODES) -> DataFrame:
    """Links that connect the distinct ``code`` values within ``max_bits`` (at most three) bits of each other, as ``node`` and ``root``.

    Every code is linked to the smallest of those it is connected with in its
    partition, so the links grow with the codes and not with the pairs.
    """
    if max_bits > 3:
        raise ValueError("codes are keyed for at most three differing bits")
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[batch.column(batch.schema.get_field_index(name)).to_numpy() for name in ("code", "turn", "more")] for batch in found]
        if not columns:
            return
        code, turn, more = (np.concatenate(parts).astype(np.int64) for parts in zip(*columns, strict=True))
        order = np.lexsort((more, turn))
        code, turn, more = code[order], turn[order], more[order]
        edges = np.flatnonzero(np.concatenate([[True], (turn[1:] != turn[:-1]) | (more[1:] != more[:-1]), [True]]))
        for first, last in zip(edges, edges[1:], strict=False):
            own, of_turn = np.unique(code[first:last]).view(np.uint64), turn[first]
            bits = np.uint64(of_turn)
            turned = (own << bits) | (own >> (np.uint64(64) - bits)) if of_turn else own
            labels = np.arange(len(own))
            for left, right in GrayIndex(turned).pairs(max_bits):
                merge_labels(labels, left, right)
            linked = np.flatnonzero(labels != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(own[linked].view(np.int64)), pa.array(own[labels[linked]].view(np.int64))], ["node", "root"])

    return _searchable(codes, group_codes).repartition("turn", "key", "more").mapInArrow(batches, "node long, root long")


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable through near fingerprints.

    Equal fingerprints are one code before the search, so large groups of copies
    cost no more than one text.  Texts without words share the fingerprint zero
    and are linked like any others.  Repeated rows stay repeated; a row without
    ``doc_id`` belongs to its group and never names it, unless all are without.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs, words_each).write.parquet(path)
    prints = spark.read.schema("doc_id long, code long").parquet(path)
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("smallest")).checkpoint()
    found = connected_components(link_codes(codes, max_bits))
    groups = codes.join(found.withColumnRenamed("node", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_code = groups.join(smallest, "component").select("code", "component_id")
    return prints.join(by_code, "code").select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")

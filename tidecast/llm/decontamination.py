"""Documents that contain benchmark items, also with their passages in another order.

Documents and items that share a run of words are compared by greedy string
tiling: the longest common runs are marked first, and words once marked are not
used again.  An item is in a document if the tiles cover enough of its words.

Spark joins the two tables on hashes of short runs of words, the seeds.  A bit map
of the benchmark's seeds, of fixed size, goes to the documents first, so that hardly
any other run of words is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.text_bytes import mix, text_blocks, text_buffer, word_hashes
from tidecast.session import fresh_dir, ship_package

SHORTEST_TILE = 5
COVERAGE = 0.8
#: Size of the bit map of seeds: 2 to this power bits, 8 MB.
MAP_BITS = 26


def greedy_tiles(item: list[int], text: list[int], shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as (start in item, start in text, length), the longest marked first.

    Running Karp-Rabin matching (Wise, "String Similarity via Greedy String Tiling
    and Running Karp-Rabin Matching"): rolling hashes of unmarked runs of the
    search length give the matches, which are then extended; the search length
    falls until the shortest tile.
    """
    free_item, free_text = [True] * len(item), [True] * len(text)
    base, modulus = 1_000_003, (1 << 61) - 1
    tiles: list[tuple[int, int, int]] = []

    def rolling(words: list[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
        lead, value, held = pow(base, length - 1, modulus), 0, 0
        for end, word in enumerate(words):
            if not free[end]:
                value = held = 0
                continue
            if held == length:
                value, held = (value - words[end - length] * lead) % modulus, held - 1
            value, held = (value * base + word) % modulus, held + 1
            if held == length:
                yield end - length + 1, value

    length = max(shortest, min(len(item), len(text)))
    while True:
        places = defaultdict(list)
        for at, value in rolling(text, free_text, length):
            places[value].append(at)
        matches = []
        for start, value in rolling(item, free_item, length):
            for at in places.get(value, ()):
                size = 0
                while start + size < len(item) and at + size < len(text) and free_item[start + size] and free_text[at + size] and item[start + size] == text[at + size]:
                    size += 1
                if size >= length:
                    matches.append((size, start, at))
        marked = False
        for size, start, at in sorted(matches, key=lambda match: (-match[0], match[1:])):
            if all(free_item[start : start + size]) and all(free_text[at : at + size]):
                free_item[start : start + size] = free_text[at : at + size] = [False] * size
                tiles.append((start, at, size))
                marked = True
        if length == shortest and not marked:
            return tiles
        length = length if marked else max(shortest, length // 2)


def seed_hashes(words: np.ndarray, firsts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``shortest`` words within one text."""
    count = len(words) - shortest + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(shortest):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(text[:count] == text[shortest - 1 :])
    return mix(total[at]), at


def _index(benchmark: DataFrame, shortest: int) -> DataFrame:
    """``item_id``, ``item`` (a digest of its text), the hashes of its ``words``, and of its runs of ``shortest`` words as ``seeds``."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, last, data, offsets in text_blocks(*text_buffer(batch.column(2))):
                words, _, _, firsts = word_hashes(data, offsets)
                seeds, at = seed_hashes(words, firsts, shortest)
                lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64))) for values, ends in ((words, firsts), (seeds, np.searchsorted(at, firsts)))]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:2], *lists], ["item_id", "item", "words", "seeds"])

    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), F.xxhash64("text").alias("item"), "text")
    return items.mapInArrow(batches, "item_id long, item long, words array<long>, seeds array<long>")


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """Which leading bits occur among the seeds, packed; its size does not depend on their number."""
    place = F.shiftrightunsigned("seed", 64 - MAP_BITS)
    words = seeds.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - MAP_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def _shared_seeds(docs: DataFrame, bits: np.ndarray, shortest: int) -> DataFrame:
    """``doc_id``, ``doc`` (a digest of its text), ``seed`` and ``start`` of the documents' runs of words that the bit map knows."""
    shift = np.uint64(64 - MAP_BITS)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, _, data, offsets in text_blocks(*text_buffer(batch.column(2))):
                words, _, _, firsts = word_hashes(data, offsets)
                seeds, at = seed_hashes(words, firsts, shortest)
                place = (seeds >> shift).astype(np.int64)
                known = np.flatnonzero(bits[place >> 6] >> (place & 63) & 1)
                text = np.searchsorted(firsts, at[known], "right") - 1
                ids = batch.select([0, 1]).take(pa.array(text + first))
                start = (at[known] - firsts[text]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(seeds[known].view(np.int64)), pa.array(start)], ["doc_id", "doc", "seed", "start"])

    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("doc"), "text")
    return texts.mapInArrow(batches, "doc_id long, doc long, seed long, start int")


def _tiled(pairs: DataFrame, shortest: int, coverage: float) -> DataFrame:
    """The pairs of document and item whose tiles cover enough of the item."""
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int32()), ("longest_tile", pa.int32())])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = np.arange(shortest)
        for batch in found:
            rows = []
            for row in range(len(batch)):
                doc_id, item_id, copies = (batch.column(i)[row].as_py() for i in range(3))
                words = batch.column(3)[row].values.to_numpy().view(np.uint64)
                hits = batch.column(4)[row].values
                start, place = (hits.field(i).to_numpy() for i in range(2))
                if len(np.unique(place[:, None] + run)) < coverage * len(words):
                    continue  # the tiles lie within these words
                shared, which = np.unique(start[:, None] + run, return_index=True)
                common = words[(place[:, None] + run).ravel()[which]].astype(object)
                breaks = np.flatnonzero(np.diff(shared) > 1) + 1
                tiles = greedy_tiles(words.tolist(), np.insert(common, breaks, -1).tolist(), shortest)
                matched = sum(size for _, _, size in tiles)
                if matched >= coverage * len(words):
                    result = {"doc_id": doc_id, "item_id": item_id, "coverage": matched / len(words), "n_tiles": len(tiles), "longest_tile": max(size for _, _, size in tiles)}
                    rows += [result] * copies
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return pairs.select("doc_id", "item_id", "copies", "words", "hits").mapInArrow(batches, "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int")


def contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST_TILE, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage``, ``n_tiles`` and ``longest_tile`` of every document that contains an item.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters and
    digits with A-Z lower-cased.  Items with fewer words than the shortest tile
    and null texts match nothing.  Documents are read once, whole and where they
    are; only runs of words that the benchmark has too are shuffled.  Repeated rows
    of either table give repeated results.
    """
    ship_package()
    spark = docs.sparkSession
    path = fresh_dir(spark, "benchmark-index")
    _index(benchmark, shortest).write.parquet(path)
    index = spark.read.schema("item_id long, item long, words array<long>, seeds array<long>").parquet(path)
    # Equal texts of the benchmark are compared once; their ids come back at the end.
    texts = index.groupBy("item").agg(F.first("words").alias("words"), F.first("seeds").alias("seeds"))
    places = texts.select("item", F.size("words").alias("n_words"), F.posexplode("seeds").alias("place", "seed"))
    hits = _shared_seeds(docs, _bit_map(places.select("seed")), shortest).join(places, "seed")
    pairs = hits.groupBy("doc_id", "doc", "item").agg(
        F.first("n_words").alias("n_words"), F.count("*").alias("n_hits"), F.collect_set(F.struct("start", "place")).alias("hits")
    )
    # A seed covers so many words at most; repeated rows of documents repeat every hit.
    likely = pairs.where(F.size(F.array_distinct("hits.place")) * shortest >= F.col("n_words") * coverage)
    likely = likely.withColumn("copies", F.expr("n_hits div size(hits)")).drop("n_words", "n_hits")
    return _tiled(likely.join(index.drop("seeds"), "item"), shortest, coverage)

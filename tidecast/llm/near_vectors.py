"""Near-duplicate embeddings by a proximity graph built on overlapping cluster shards.

Vectors are dealt to the shards of their nearest cluster centres, with those near
a border in several shards.  Each shard builds a graph; a vector's links from all
its shards are united; and every vector searches all its shards for vectors in
range.  A pair counts for both vectors, in the first shard that they share.  How
wide the borders are follows from made pairs at the limit of the range, so that
nearly all of them share a shard.  Cosines are checked in double precision, and
the share of links found is measured against brute force on a sample.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import flat_graph
from tidecast.llm.components import connected_components, merge_labels
from tidecast.session import fresh_dir, shared_dir, ship_package

LEAST_COSINE = 0.9
#: Vectors of a shard, about; a larger cluster is searched in several pieces.
SHARD_VECTORS = 1_000
LARGEST_PIECE = 4_000
#: Distinct vectors that the cluster centres are fitted on, and centres, at most.
SAMPLE_VECTORS, CENTRES = 20_000, 2_000
#: Share of the pairs at the limit of the range that must have a shard in common, and pairs that it is measured on.
TOGETHER, PAIRS = 0.995, 4_000
#: Vectors compared with all others: the larger number if the smaller one meets fewer than ``GROUPS`` groups.
AUDITED, GROUPS = (2_000, 20_000), 50
#: The share of their links that must be found.
RECALL = 0.95
#: Queries, and pairs, that a search handles at once.
QUERIES, PART = 1_024, 100_000

_log = logging.getLogger(__name__)


def unit_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors of an Arrow list column scaled to length one, in double precision; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), dimensions))
    found[np.arange(dimensions) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    found /= np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def centres_of(vectors: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Cluster centres on the unit sphere."""
    random = np.random.default_rng(31)
    centres = vectors[random.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 0, total / np.maximum(size, 1e-12), centres)
    return centres


def overlap_for(vectors: np.ndarray, centres: np.ndarray, least: float) -> float:
    """The difference of cosines up to which a vector joins the shards of centres behind its nearest.

    Each vector of a sample gets a partner with a cosine of ``least``, in a random
    direction spread like the sample.  ``TOGETHER`` of these pairs share a shard.
    """
    one = vectors[:PAIRS]
    spread = np.linalg.qr(vectors, "r")
    aside = np.random.default_rng(31).normal(size=(len(one), len(spread))) @ spread
    aside = aside - np.einsum("nd,nd->n", aside, one)[:, None] * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    behind = [near.max(1, keepdims=True) - near for near in (one @ centres.T, (least * one + np.sqrt(max(0, 1 - least**2)) * aside) @ centres.T)]
    return float(np.quantile(np.maximum(*behind).min(1), TOGETHER)) + 1e-9


def _dealt(classes: DataFrame, centres: np.ndarray, dimensions: int, overlap: float) -> DataFrame:
    """Each vector once for every shard it belongs to, with the list of these ``shards``."""

    def batches(found):
        for batch in found:
            cosines = unit_vectors(batch.column(2), dimensions) @ centres.T
            row, shard = np.nonzero(cosines >= cosines.max(1, keepdims=True) - overlap)
            ends = np.searchsorted(row, np.arange(len(cosines) + 1)).astype(np.int32)
            shard = pa.array(shard.astype(np.int32))
            taken = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), shard), *batch.columns], names[1:]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([shard, *taken.columns], names)

    names = ["shard", "shards", "node", "copies", "embedding"]
    dealt = classes.select("node", "copies", "embedding").mapInArrow(batches, "shard int, shards array<int>, node long, copies long, embedding array<double>")
    sizes = dealt.groupBy("shard").agg(F.ceil(F.count("*") / LARGEST_PIECE).cast("int").alias("pieces"))  # one row per centre
    return dealt.join(F.broadcast(sizes), "shard").withColumn("own", F.pmod(F.xxhash64("node"), "pieces").cast("int"))


def shards_before(shards: pa.Array, shard: int) -> np.ndarray:
    """For each vector's list of shards, those with a smaller number than ``shard`` as a row of bits."""
    row, of = np.repeat(np.arange(len(shards)), np.diff(shards.offsets.to_numpy())), shards.flatten().to_numpy()
    row, of = row[of < shard], of[of < shard]
    names, bit = np.unique(of, return_inverse=True)
    bits = np.zeros((len(shards), 64 * (len(names) // 64 + 1)), bool)
    bits[row, bit] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _links(classes: DataFrame, centres: np.ndarray, dimensions: int, least: float, overlap: float) -> DataFrame:
    """``node``, ``n_links`` and ``root``: links of each distinct vector, and a vector it is connected with."""
    spark = classes.sparkSession
    path = fresh_dir(spark, "shards")
    _dealt(classes, centres, dimensions, overlap).write.parquet(path)
    dealt = spark.read.parquet(path)

    def graph(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        links = flat_graph.build(unit_vectors(table.column("embedding").combine_chunks(), dimensions))
        return pa.table({"node": nodes, "links": pa.array([nodes[row[row >= 0]] for row in links], pa.list_(pa.int64()))})

    united = dealt.groupBy("shard", "own").applyInArrow(graph, "node long, links array<long>").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
    # Of two pieces one visits the other: each piece visits the half of the circle that follows it.
    further = F.expr("(pieces - 1) div 2 + if(pieces % 2 = 0 and own < pieces div 2, 1, 0)").cast("int")
    visits = F.explode(F.transform(F.sequence(F.lit(0), further), lambda step: ((F.col("own") + step) % F.col("pieces")).cast("int")))
    placed = dealt.join(united, "node").withColumn("piece", visits)

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        vectors = unit_vectors(table.column("embedding").combine_chunks(), dimensions)
        inside = table.column("own").to_numpy() == table.column("piece").to_numpy()
        stored, visitors = np.flatnonzero(inside), np.flatnonzero(~inside)
        if not len(stored):
            return empty
        known, lists = nodes[stored], table.column("links").combine_chunks().take(pa.array(stored))
        sizes, far = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        place = np.minimum(np.searchsorted(known, far), len(known) - 1)
        row, place = np.repeat(np.arange(len(known)), sizes)[known[place] == far], place[known[place] == far]
        counts = np.bincount(row, minlength=len(known))
        links = np.full((len(known), max(1, counts.max())), -1)
        links[row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)] = place
        held = vectors[stored]
        entry = flat_graph.medoid(held)
        before = shards_before(table.column("shards").combine_chunks(), table.column("shard")[0].as_py())
        totals, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))

        def count(left: np.ndarray, right: np.ndarray) -> None:
            for start in range(0, len(left), PART):
                a, b = left[start : start + PART], right[start : start + PART]
                merge_labels(labels, a, b)
                new = ~(before[a] & before[b]).any(1)
                np.add.at(totals, a[new], copies[b[new]])
                np.add.at(totals, b[new], copies[a[new]])

        # Two stored vectors both ask for each other; a pair counts if either finds it.
        met = np.zeros((len(stored), len(stored)), bool)
        for start in range(0, len(stored), QUERIES):
            query, node = flat_graph.within_range(held, links, held[start : start + QUERIES], entry, least)
            query += start
            met[np.minimum(query, node), np.maximum(query, node)] = True
        np.fill_diagonal(met, False)
        for start in range(0, len(stored), QUERIES):
            one, other = np.nonzero(met[start : start + QUERIES])
            count(stored[start + one], stored[other])
        for start in range(0, len(visitors), QUERIES):
            asking = visitors[start : start + QUERIES]
            query, node = flat_graph.within_range(held, links, vectors[asking], entry, least)
            count(asking[query], stored[node])
        # One link to a connected vector is enough for the components.
        return pa.table({"node": nodes, "n_links": totals, "root": nodes[labels]})

    empty = pa.table({name: pa.array([], pa.int64()) for name in ("node", "n_links", "root")})
    path = fresh_dir(spark, "links")
    placed.groupBy("shard", "piece").applyInArrow(search, "node long, n_links long, root long").where("n_links > 0 or node <> root").write.parquet(path)
    return spark.read.schema("node long, n_links long, root long").parquet(path)


def _true_links(classes: DataFrame, dimensions: int, least: float) -> dict[int, int]:
    """The vectors of a sample that have links, and how many, by comparing the sample with all vectors."""
    true: dict[int, int] = {}
    for size in AUDITED:
        sample = classes.orderBy(F.xxhash64("node"), "node").limit(size).select("node", "embedding").toArrow()
        nodes, asked = sample.column("node").to_numpy(), unit_vectors(sample.column("embedding").combine_chunks(), dimensions)

        def batches(found, nodes=nodes, asked=asked):
            total = np.zeros(len(nodes), np.int64)
            for batch in found:
                node, copies, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), unit_vectors(batch.column(2), dimensions)
                for start in range(0, len(node), 500):
                    row, near = np.nonzero(vectors[start : start + 500] @ asked.T >= least)
                    row, near = row[node[start + row] != nodes[near]] + start, near[node[start + row] != nodes[near]]
                    np.add.at(total, near, copies[row])
            linked = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(total[linked])], ["node", "links"])

        rows = classes.select("node", "copies", "embedding").mapInArrow(batches, "node long, links long").groupBy("node").agg(F.sum("links")).collect()
        true = dict(map(tuple, rows))
        if len(nodes) < size or sum(1 / (1 + links) for links in true.values()) >= GROUPS:
            break
    return true


def recall_of(true: dict[int, int], found: dict[int, int]) -> float | None:
    """The mean share of links found, in which every group weighs about the same however large; none without links."""
    if not true:
        return None
    weights = {node: 1 / (1 + links) for node, links in true.items()}
    return sum(weight * min(1, found.get(node, 0) / true[node]) for node, weight in weights.items()) / sum(weights.values())


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of at least ``least``), ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept`` (whether that is its own).

    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing, nor do those without ``vec_id``.  Equal vectors are one node with a
    count.  Rows that repeat a ``vec_id`` are taken for one vector.
    """
    ship_package()
    spark = vectors.sparkSession
    shared_dir(spark)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    path = fresh_dir(spark, "vectors")
    vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).write.parquet(path)
    classes = spark.read.schema("embedding array<double>, node long, copies long").parquet(path)
    count, dimensions = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS).select("embedding").toArrow().column("embedding").combine_chunks()
    sample = unit_vectors(sample, dimensions)
    apart = len(sample) // 5  # centres lie closer to the vectors that they are fitted on
    centres = centres_of(sample[apart:], min(CENTRES, count // SHARD_VECTORS + 1))
    overlap, true = overlap_for(sample[: apart + 1], centres, least), _true_links(classes, dimensions, least)
    while True:
        links = _links(classes, centres, dimensions, least, overlap)
        found = links.where(F.col("node").isin(list(true))).groupBy("node").agg(F.sum("n_links")).collect() if true else []
        recall = recall_of(true, dict(map(tuple, found)))
        if recall is None:
            _log.warning("no vector of the sample has links, so the share of links found is not measured")
            break
        _log.info("found %.3f of the sampled links with an overlap of %.2f", recall, overlap)
        if recall >= RECALL or overlap > 1:
            break
        overlap = max(2 * overlap, 0.01)
    totals = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    components = connected_components(links.select("node", "root"))
    found = classes.join(totals, "node", "left").join(components, "node", "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    usable_rows = vectors.where(usable).join(found, "embedding").select("vec_id", "n_links", "component_id")
    others = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable_rows.unionAll(others).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

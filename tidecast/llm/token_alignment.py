"""Alignment of two tokenizers over the same texts.

The tokens of both cover the same bytes, so their ends can be merged like two sorted
lists: between two neighbouring ends lies exactly one pair of overlapping tokens.
The merge is cut by merge-path partitioning (Green, McColl and Bader, "GPU Merge
Path"): a binary search on each diagonal finds where a piece of ``PIECE`` steps begins
in both lists.  All pieces of a block of documents then advance together.

How many documents link a pair of ids is counted for each block first; only these
counts are shuffled, never one row for every link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.byte_tokens import SPLIT_PATTERN, codec
from tidecast.llm.text_bytes import text_blocks, text_buffer
from tidecast.llm.worker_state import keep
from tidecast.session import fresh_dir, ship_package

#: Steps of one piece of the merge.
PIECE = 64
#: Bytes of text that are aligned at once; a longer text is one block.
BLOCK_BYTES = 1 << 22
ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "seen binary, times binary, pairs array<long>, docs array<long>"
)
LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def piece_starts(a: np.ndarray, b: np.ndarray, steps: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of ``steps`` merged ends begins in the sorted ``a`` and ``b``; of equal ends, that of ``a`` comes first."""
    diagonal = np.arange(0, len(a) + len(b), steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        from_a = np.zeros(len(diagonal), bool)
        from_a[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & from_a, middle + 1, low), np.where(open_ & ~from_a, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two covers of the same bytes, given by their ascending ends.

    Returns the token numbers of each overlapping pair in text order, and whether
    both tokens of the pair end together, which ends a group.
    """
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    at_a, at_b = piece_starts(a, b, steps)
    shape, last = (steps, len(at_a)), np.iinfo(np.int64).max
    a_end, b_end = np.append(a, last), np.append(b, last)
    of_a, of_b, kind = np.empty(shape, np.int32), np.empty(shape, np.int32), np.empty(shape, np.int8)
    previous = np.where(at_a > 0, a[at_a - 1], -1)
    for step in range(steps):
        end_a, end_b = a_end[at_a], b_end[at_b]
        take = end_a <= end_b
        of_a[step], of_b[step] = at_a, at_b
        # 0: nothing between equal ends (or past the last one), 1: a link, 2: the last link of a group
        kind[step] = np.where(take, 1 + (end_a == end_b), previous != end_b)
        previous = np.where(take, end_a, previous)
        at_a = np.minimum(at_a + take, len(a))
        at_b = np.minimum(at_b + ~take, len(b))
    # Pieces follow one another, so reading them in order stitches groups that cross a border.
    kind = kind.T.ravel()[: len(a) + len(b)]
    link = kind > 0
    return of_a.T.ravel()[: len(kind)][link].astype(np.int64), of_b.T.ravel()[: len(kind)][link].astype(np.int64), kind[link] == 2


class Aligner:
    """Two vocabularies with the bytes and the written form of each id."""

    def __init__(self, ranks_path: str, pieces_path: str, pattern: str):
        import sentencepiece

        self.a = codec(ranks_path, pattern)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.size_a, self.size_b = self.a.texts.n_vocab, self.b.get_piece_size()
        known = {self.a.texts.encode_single_token(token): token for token in self.a.texts.token_byte_values()}
        self.bytes_a = [known.get(i, b"") for i in range(self.size_a)]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(list(range(self.size_b))))
        ]
        self.length_a, self.length_b = (np.array([len(token) for token in table], np.int64) for table in (self.bytes_a, self.bytes_b))
        #: Each id as text with what follows it: a comma, or the end of its side of the group.
        self.written = np.array([f"{i}{mark}".encode() for mark in ",|" for i in range(self.size_a)] + [f"{i}{mark}".encode() for mark in ",;" for i in range(self.size_b)], object)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and ``text`` in both vocabularies; none if either does not give back these bytes."""
        if text:
            a, b = np.frombuffer(self.a.encode(" " + text), "<u4").astype(np.int64), self.b.encode(text)
            whole = b" " + text.encode()
            if b"".join(map(self.bytes_a.__getitem__, a.tolist())) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                return a, np.array(b, np.int64)
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray]:
        """Counts for each text, digests of its groups, and text number, a id and b id of each link."""
        found = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(one[side]) for one in found], np.int64) for side in range(2))
        a, b = (np.concatenate([one[side] for one in found]) for side in range(2))
        link_a, link_b, ends = overlaps(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        text = np.repeat(np.arange(len(texts)), n_a)[link_a]
        n_groups = np.bincount(text[ends], minlength=len(texts))
        marks = self._written(a, b, link_a[ends], link_b[ends])
        until = np.cumsum(n_a + n_b)
        digests = [hashlib.sha256(b"".join(marks[end - size : end])[:-1]).hexdigest() if size else "" for end, size in zip(until.tolist(), (n_a + n_b).tolist(), strict=True)]
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(text, minlength=len(texts))}
        return counts, digests, (text * self.size_a + a[link_a]) * self.size_b + b[link_b]

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[bytes]:
        """The written tokens of all groups, of which the last tokens are given: first those of ``a``, then those of ``b``."""
        code_a, code_b = a.copy(), b + 2 * self.size_a
        code_a[last_a] += self.size_a
        code_b[last_b] += self.size_b
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(np.cumsum(in_b) - in_b, in_a)] = code_a
        codes[np.arange(len(b)) + np.repeat(np.cumsum(in_a), in_b)] = code_b
        return self.written[codes].tolist()


def _binaries(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for each slice of ``values`` between ``edges``."""
    data = np.ascontiguousarray(values.astype("<u4"))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(data)])


class Alignment:
    """Aligned documents and linked id pairs, both read from the shared folder.

    ``pairs``: ``a``, ``b``, ``docs`` (documents that link the two ids) and ``best``
    (whether no other pair of ``a`` has more).
    """

    def __init__(self, docs: DataFrame, ranks_path: str, pieces_path: str, pattern: str = SPLIT_PATTERN):
        """Align the ``text`` of each row of ``docs``; ``doc_id`` is carried along, null and repeated ones too."""
        spark = docs.sparkSession
        ship_package()
        folder = fresh_dir(spark, "alignment")

        def aligner() -> Aligner:
            return keep(("aligner", ranks_path, pieces_path, pattern), lambda: Aligner(ranks_path, pieces_path, pattern))

        def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            number = TaskContext.get().partitionId() << 32
            for batch in found:
                for first, last, _, _ in text_blocks(*text_buffer(batch.column(1)), size=BLOCK_BYTES):
                    rows = last - first
                    counts, digests, links = aligner().align(batch.column(1).slice(first, rows).to_pylist())
                    links, times = np.unique(links, return_counts=True)
                    text, pair = np.divmod(links, aligner().size_a * aligner().size_b)
                    pairs, place, docs_of = np.unique(pair, return_inverse=True, return_counts=True)
                    edges = np.searchsorted(text, np.arange(rows + 1))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(rows, number)), batch.column(0).slice(first, rows), *map(pa.array, counts.values()), pa.array(digests, pa.string()),
                        _binaries(place, edges), _binaries(times, edges), pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int64())),
                    ], names)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number]), *(pa.nulls(1, pa.int64()) for _ in range(5)), pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
                        pa.array([pairs], pa.list_(pa.int64())), pa.array([docs_of], pa.list_(pa.int64())),
                    ], names)
                    number += 1

        names = [field.split()[0] for field in ALIGNED.split(", ")]
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, ALIGNED).write.option("compression", "zstd").parquet(f"{folder}/texts")
        read = spark.read.schema(ALIGNED)
        self._texts = read.parquet(f"{folder}/texts").where("pairs is null").drop("pairs", "docs")
        in_blocks = read.parquet(f"{folder}/texts").where("pairs is not null")
        self._of_block = in_blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs"))).select("block", F.col("pos").alias("place"), "col.*")
        size_b = _vocabulary_size(pieces_path)
        total = self._of_block.groupBy(F.col("pairs").alias("pair")).agg(F.sum("docs").alias("docs"))
        total = total.withColumns({"a": F.expr(f"pair div {size_b}"), "b": F.expr(f"pair % {size_b}")})
        # An id is linked to no more ids than the other vocabulary has, which bounds each window.
        most = F.max("docs").over(Window.partitionBy("a"))
        total.withColumn("best", F.col("docs") == most).write.parquet(f"{folder}/pairs")
        self.pairs = spark.read.schema("pair long, docs long, a long, b long, best boolean").parquet(f"{folder}/pairs")

    def documents(self) -> DataFrame:
        """One row for each document.

        ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the groups between bytes
        where tokens of both end, ``n_links`` the overlapping tokens, ``n_best`` those
        whose pair is the best of its first id; ``count_sum`` adds up the documents
        of each link's pair.  ``groups_sha256`` is the digest of the groups written as
        ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty or not given back byte by
        byte by both vocabularies has no tokens: zeros and an empty digest.
        """
        known = self._of_block.join(self.pairs.select(F.col("pair").alias("pairs"), F.col("docs").alias("all"), "best"), "pairs")
        known = known.select("block", "place", "all", "best")

        def add(texts: pa.Table, pairs: pa.Table) -> pa.Table:
            documents, best = np.zeros((2, len(pairs)), np.int64)
            place = pairs["place"].to_numpy()
            documents[place], best[place] = pairs["all"].to_numpy(), pairs["best"].to_numpy()
            sums = [
                (int(documents[seen] @ times), int(best[seen] @ times))
                for seen, times in ((np.frombuffer(s.as_buffer(), "<u4"), np.frombuffer(t.as_buffer(), "<u4").astype(np.int64)) for s, t in zip(texts["seen"], texts["times"], strict=True))
            ]
            count, n_best = (pa.array([one[i] for one in sums], pa.int64()) for i in range(2))
            return pa.table([*(texts[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), n_best, count, texts["groups_sha256"]], [field.split()[0] for field in LINKED.split(", ")])

        return self._texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(add, LINKED)


def _vocabulary_size(pieces_path: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()

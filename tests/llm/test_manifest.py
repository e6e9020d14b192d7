import hashlib

import pytest

from tidecast.llm import manifest
from tidecast.session import fresh_dir

FIELDS = ["doc_id", "lang", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Every level of a tree, lowest first."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        run = level[place // 8 * 8 : place // 8 * 8 + 8]
        found.append((run[: place % 8], run[place % 8 + 1 :]))
        place //= 8
    return found


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, row_digest(r[:3]))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([row_digest(r[:3]) for r in groups[g]]) for g in order}
    top = tree([trees[g][-1][0] for g in order])
    for number, group in enumerate(order):
        for place, row in enumerate(groups[group]):
            path = siblings(trees[group], place) + siblings(top, number)
            folded = row_digest((*row[:2], row[3]))
            for left, right in path:
                folded = digest("".join([*left, folded, *right]))
            root = top[-1][0]
            yield (row[0], trees[group][0][place], trees[group][-1][0], root, digest("".join(x for left, right in path for x in left + right)), folded, folded == root)


@pytest.mark.parametrize("levels, groups, rows", [(1, 3, 700), (4, 2, 75), (4, 1, 9), (1, 70, 200), (4, 0, 1)])
def test_proofs_match_a_tree_built_in_one_piece(spark, monkeypatch, levels, groups, rows):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    texts = [None, "", "Ünïcode TEXT", "plain", "A" * 50_000]
    data = [(i * 7 % 1000, None if groups == 0 or i % 5 == 0 and groups > 1 else f"l{i % groups}", texts[i % 5]) for i in range(rows)]
    data = [(*row, row[2] if row[0] % 3 else row[2] and row[2].lower()) for row in data]
    data += data[:2] + [(None, "l0", "no key", "no key")]
    docs = spark.createDataFrame(data, "doc_id long, lang string, text string, copy string")
    found = manifest.build(docs.selectExpr("*", "1 AS tree", "2 AS place"), fresh_dir(spark, "manifest"), FIELDS, "lang", "doc_id", {"text": "copy"})
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(data), key=str)


def test_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.build(docs, fresh_dir(spark, "manifest"), FIELDS, "lang", "doc_id").collect() == []

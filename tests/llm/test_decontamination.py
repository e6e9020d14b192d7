import re

import numpy as np

from tidecast.llm import decontamination as dc


def test_tiles_are_longest_first_and_do_not_overlap():
    item = list(range(20))
    text = [*range(10, 20), 99, *range(0, 10), 98, *range(5, 12)]
    assert sorted(dc.greedy_tiles(item, text, 5)) == [(0, 11, 10), (10, 0, 10)]
    assert dc.greedy_tiles(item, [1, 2, 3, 4], 5) == []


def test_finds_reordered_items_and_leaves_others(spark):
    words = [f"w{i}" for i in range(24)]
    item = " ".join(words)
    texts = [item.upper() + " end", " ".join([*words[12:], "x", *words[:12]]), " ".join(words[:12]), "w1 w2 w3 w4 w5 " * 9, None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    rows = {r.doc_id: (r.item_id, r.coverage, r.n_tiles) for r in dc.contaminated(docs, items).collect()}
    assert rows == {0: (7, 1.0, 1), 1: (7, 1.0, 2)}
    assert dc.contaminated(docs, items.limit(0)).count() == dc.contaminated(docs.limit(0), items).count() == 0


def plain_search(docs, items, shortest=5, least=0.8):
    """Every pair of document and item by tiling whole texts word by word."""
    found = []
    for doc_id, text in docs:
        for item_id, item in items:
            words, wanted = (re.findall(r"[a-z0-9]+", (t or "").lower()) for t in (text, item))
            numbers = {word: i for i, word in enumerate({*words, *wanted})}
            tiles = dc.greedy_tiles([numbers[w] for w in wanted], [numbers[w] for w in words], shortest) if wanted and words else []
            matched = sum(size for _, _, size in tiles)
            if matched and matched >= least * len(wanted):
                found.append((doc_id, item_id, matched / len(wanted), len(tiles), max(size for _, _, size in tiles)))
    return sorted(found, key=str)


def test_equals_tiling_of_every_pair(spark):
    """Made-up texts from few words, so that runs repeat within and between them."""
    random = np.random.default_rng(5)
    make = lambda low, high: " ".join(f"v{w}" for w in random.integers(0, 12, random.integers(low, high)) ** 2)
    items = [(i, make(4, 40)) for i in range(12)]
    items += [(3, items[3][1]), (50, items[4][1]), (51, None), (None, items[5][1])]
    docs = [(i, make(0, 60)) for i in range(30)]
    for i in range(40, 70):
        words = items[i % 12][1].split()
        cut = int(random.integers(0, len(words)))
        docs.append((i, " ".join([make(0, 20), *words[cut:], "-- x,", *words[:cut], make(0, 20)])))
    docs += [docs[-1], docs[-1], (None, docs[-2][1]), (71, None), (72, ""), (73, make(60_000, 60_001) + " " + items[0][1])]
    given = spark.createDataFrame([(*doc, 0, 0) for doc in docs], "doc_id long, text string, seed int, item int").repartition(5)
    found = dc.contaminated(given, spark.createDataFrame(items, "item_id long, text string"))
    expected = plain_search(docs[:-1], items)
    assert len(expected) > 30
    rows = sorted(map(tuple, found.collect()), key=str)
    assert [row for row in rows if row[0] != 73] == expected
    assert (73, 0, 1.0) in [row[:3] for row in rows]

import numpy as np
import xxhash

from tidecast.llm import simhash
from tidecast.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(keys, near):
    """Smallest key reachable from each key, by brute force."""
    found = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if near(a, b) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = [" ".join(rng.choice(["ab", "Cd", "é", "x\x0by", "1"], 300)) for _ in range(15)]
    texts = [None, "", " \t\n", "One", "one", "one two", *base, *base[:4], *(t + " tail" for t in base), *(t.replace("ab ab ab", "ab zz ab", 1) for t in base)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)


def test_large_keys_are_split_without_losing_links(spark):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(0, 2**62))
    codes = {centre, 0, 2**64 - 1}
    for _ in range(300):
        code = centre
        for bit in rng.choice(64, rng.integers(1, 9), replace=False):
            code ^= 1 << int(bit)
        codes.add(code)
    signed = {c: int(np.uint64(c).astype(np.int64)) for c in codes}
    expected = groups([*signed.values()], lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    frame = spark.createDataFrame([(c,) for c in signed.values()], "code long")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    for size in (5, 10_000):
        found = {r.node: r.component for r in connected_components(simhash.link_codes(frame, group_codes=size)).collect()}
        assert {c: found.get(c, c) for c in expected} == expected


def test_components_of_a_long_path_and_a_star(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(50)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, root long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 50)}, 201: 200}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

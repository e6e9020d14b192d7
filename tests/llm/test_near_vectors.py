import numpy as np

from tidecast.llm import near_vectors


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", 150)
    monkeypatch.setattr(near_vectors, "LARGEST_PIECE", 120)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 16))
    near = np.repeat(base[:20], 6, 0) + rng.normal(size=(120, 16)) * 0.1
    rows = np.concatenate([base, near, np.repeat(base[:1], 30, 0), 3 * base[1:2]]).tolist()
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    vectors = spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows + odd)], "vec_id long, embedding array<double>, node string")
    found = near_vectors.near_duplicates(vectors).toPandas().set_index("vec_id").sort_index()
    assert len(found) == len(rows) + len(odd)
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    counts = linked.sum(1)
    got = found.n_links.to_numpy()
    assert (got[: len(rows)] <= counts).all() and got.sum() >= 0.97 * counts.sum()
    assert (got[len(rows) :] == 0).all() and found.kept.iloc[len(rows) :].all()
    component = np.arange(len(rows))
    for _ in range(20):
        component = np.minimum(component, np.where(linked, component, len(rows)).min(1))
    assert (found.component_id.to_numpy()[: len(rows)] == component).mean() > 0.97


def test_empty_table(spark):
    assert near_vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_links_across_shard_borders_count_for_both_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", 40)
    rng = np.random.default_rng(5)
    one, aside = rng.normal(size=(2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(1, keepdims=True) * one
    other = 0.905 * one + np.sqrt(1 - 0.905**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = np.concatenate([one, other]).tolist()
    found = near_vectors.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    links = found.n_links.to_numpy()
    assert links.max() == 1 and links.mean() >= 0.98
    assert (links[:1000] == links[1000:]).all()
    assert (found.component_id.to_numpy() == np.tile(np.arange(1000), 2)).mean() >= 0.98


def test_recall_shows_small_groups_beside_a_large_one():
    small, large = {i: 1 for i in range(20)}, {i: 1000 for i in range(100, 300)}
    found = {**{i: 1 for i in range(15)}, **large}
    assert 0.74 < near_vectors.recall_of(small | large, found) < 0.77
    assert near_vectors.recall_of({}, {}) is None


def test_sample_grows_until_it_holds_linked_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "AUDITED", (5, 1000))
    rows = np.eye(300)
    rows[299] = rows[0] + 0.01 * rows[1]
    classes = spark.createDataFrame([(i, 2, row) for i, row in enumerate(rows.tolist())], "node long, copies long, embedding array<double>")
    assert near_vectors._true_links(classes, 300, 0.9) == {0: 2, 299: 2}

import numpy as np
import pytest

from tests.conftest import folder
from tests.made_sales import daily_rows, feed
from tidecast.plans import similar_series as S
from tidecast.sources.tables import read_table


def plain_means(profiles, groups, starts):
    """Least sum of squared distances of k-means from random starts."""
    random, least = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = profiles[random.choice(len(profiles), groups, replace=False)]
        for _ in range(200):
            group = ((profiles[:, None] - centres) ** 2).sum(2).argmin(1)
            moved = np.array([profiles[group == g].mean(0) if (group == g).any() else centres[g] for g in range(groups)])
            if np.allclose(moved, centres, atol=1e-12):
                break
            centres = moved
        least = min(least, ((profiles[:, None] - centres) ** 2).sum(2).min(1).sum())
    return least


def test_groups_of_the_feed(spark, tmp_path):
    sales = read_table(spark, folder("sf0.01"), "daily_sales")
    rows = S.group_similar_series(sales, str(tmp_path)).collect()
    profile = {(r.store, r.item): r.profile for r in spark.read.parquet(f"{tmp_path}/profiles").collect()}
    centre = {r.group_id: np.array([r[part] for part in S.PARTS]) for r in spark.read.parquet(f"{tmp_path}/centres").collect()}
    assert {r.group_id for r in rows} == set(centre) == set(range(1, 9)) and len(rows) == len(profile)
    for r in rows:
        apart = {g: np.linalg.norm(profile[r.store, r.item] - c) for g, c in centre.items()}
        assert r.distance == pytest.approx(apart[r.group_id]) and r.distance <= min(apart.values()) + 1e-6
    assert sum(r.distance**2 for r in rows) <= 1.1 * plain_means(np.array(list(profile.values())), 8, 100)


def test_few_profiles_and_left_out_series(spark, tmp_path):
    """Made-up series: two patterns at several levels, one too short, one that sells nothing."""
    weekend, summer = (lambda level: lambda d: level * (1 + d.weekday() // 5)), (lambda level: lambda d: level * (1 + d.month // 6))
    made = [(1, weekend(1), 400), (2, weekend(10), 400), (3, summer(3), 400), (4, summer(30), 400), (5, weekend(5), 90), (6, lambda d: 0, 400)]
    sales = feed(spark, *[daily_rows(store, 1, "2016-01-01", days, units) for store, units, days in made])
    found = {r.store: r for r in S.group_similar_series(sales, f"{tmp_path}/a").collect()}
    assert set(found) == {1, 2, 3, 4} and all(r.distance == pytest.approx(0, abs=1e-9) for r in found.values())
    assert found[1].group_id == found[2].group_id != found[3].group_id == found[4].group_id
    assert S.group_similar_series(sales.limit(0), f"{tmp_path}/b").collect() == []

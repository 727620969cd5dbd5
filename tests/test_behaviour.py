"""Customer behaviour against reference SQL, on plain and on odd tables, and a funnel worked out by hand."""

from __future__ import annotations

import random

import pytest

from loomwork.plans import behaviour
from oracle import assert_same

CASES = [
    (behaviour.customer_retention, behaviour.CUSTOMER_RETENTION_SQL),
    (behaviour.click_funnel, behaviour.CLICK_FUNNEL_SQL),
    (behaviour.items_bought_together, behaviour.ITEMS_BOUGHT_TOGETHER_SQL),
    (behaviour.channel_attribution, behaviour.CHANNEL_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_funnel_equals_a_walk_through_each_users_events(spark):
    rng, steps, hour = random.Random(5), ["a", "b", "c"], 3_600_000_000
    rows = [(f"u{rng.randrange(40)}", rng.choice("abcx"), rng.randrange(6) * hour // 2) for _ in range(400)] + [(None, "a", 1), ("n", "a", None)]
    expected = {}
    for user in {u for u, _, t in rows if u and t is not None}:
        reached, at = 0, -1
        while reached < len(steps):
            later = [t for u, name, t in rows if u == user and name == steps[reached] and t is not None and t > at]
            if not later:
                break
            reached, at = reached + 1, min(later)
        expected[user] = reached
    found = behaviour.funnel_depths(spark.createDataFrame(rows, "u string, name string, t long"), "u", "name", "t", steps)
    assert {r["user"]: r["reached"] for r in found.collect()} == expected

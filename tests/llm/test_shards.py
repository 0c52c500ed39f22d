"""Exact shard sizes and a uniform shuffle."""

import numpy as np

from termweave.llm import shards


def test_matrix_has_the_given_sums_and_the_right_mean():
    sizes = shards.part_sizes(103, 5, 2)
    assert sizes.sum() == 103 and sizes.sum(axis=1).max() - sizes.sum(axis=1).min() <= 1
    blocks = [50, 0, 33, 20]
    drawn = np.array([shards.draw_matrix(blocks, sizes, seed) for seed in range(400)])
    assert (drawn.sum(axis=(2, 3)) == blocks).all() and (drawn.sum(axis=1) == sizes).all() and (drawn >= 0).all()
    expected = np.array(blocks)[:, None, None] * sizes / 103
    assert np.abs(drawn.mean(axis=0) - expected).max() < 0.5


def test_draws_beyond_a_billion_follow_the_same_law():
    rng = np.random.default_rng(1)
    draws = np.array([shards.hypergeometric(rng, 3_000_000_000, 9_000_000_000, 40_000) for _ in range(2000)])
    assert abs(draws.mean() - 10_000) < 8 and abs(draws.std() - np.sqrt(40_000 * 0.25 * 0.75)) < 6


def test_every_row_gets_one_place(spark):
    rows = spark.range(1003).selectExpr("if(id % 3 = 0, null, id % 7) AS key", "'x' AS shard", "id AS n").repartition(7)
    for at_once in (1_000_000, 50):
        placed = shards.shuffle_into_shards(rows, 10, seed=3, rows_at_once=at_once)
        found = placed.collect()
        assert sorted(r.n for r in found) == list(range(1003))
        by_shard = {}
        for r in found:
            by_shard.setdefault(r.shard, []).append(r.slot)
        assert sorted(by_shard) == list(range(10))
        assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
        assert {len(slots) for slots in by_shard.values()} == {100, 101}
        order = [r.n for r in sorted(found, key=lambda r: (r.shard, r.slot))]
        assert abs(np.corrcoef(order, range(1003))[0, 1]) < 0.15
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_few_and_no_rows(spark):
    assert sorted((r.shard, r.slot) for r in shards.shuffle_into_shards(spark.range(3), 5).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert shards.shuffle_into_shards(spark.range(0), 5).count() == 0

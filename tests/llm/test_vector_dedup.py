"""Near-duplicate embeddings, against all pairs."""

import numpy as np
import pytest

from tests.conftest import data_dir
from tierline.sources import read_input
from tierline.llm import vector_dedup
from tierline.llm.vector_dedup import Links, cover_tree, near_duplicate_vectors, run_near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>, component string"


def by_all_pairs(rows, least=0.95):
    """Links, smallest reachable id and verdict of every row, by comparing all pairs."""
    usable = [
        (at, row[0], np.array(row[1], float))
        for at, row in enumerate(rows)
        if row[0] is not None and row[1] and None not in row[1] and np.isfinite(row[1]).all() and any(row[1])
    ]
    wide = max((len(v) for *_, v in usable), default=0)
    x = np.zeros((len(usable), wide))
    for at, (*_, v) in enumerate(usable):
        v = v / np.abs(v).max()
        x[at, : len(v)] = v / np.linalg.norm(v)
    near = x @ x.T >= least
    ids = np.array([vec_id for _, vec_id, _ in usable])
    group = ids.copy()
    near |= ids[:, None] == ids
    for _ in rows:
        group = np.where(near, group, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
    links = (x @ x.T >= least).sum(axis=1) - 1
    found = {at: (int(n), int(g)) for (at, *_), n, g in zip(usable, links, group)}
    out = []
    for at, row in enumerate(rows):
        n, component = found.get(at, (0, row[0]))
        out.append((row[0], n, component, row[0] is None or component == row[0]))
    return sorted(out, key=str)


def results(spark, rows, **options):
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    return sorted((tuple(r) for r in near_duplicate_vectors(df, **options).collect()), key=str)


def families(seed, n=300, wide=12):
    """Made-up vectors: some alone, a family of near copies, a chain and exact copies."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, wide))
    x[:90] = x[0] + rng.normal(size=(90, wide)) * 0.15
    x[100:140] = x[100]
    for i in range(151, 180):
        x[i] = x[i - 1] + rng.normal(size=wide) * 0.2
    ids = rng.permutation(n) + 5
    return [(int(i), v.tolist()) for i, v in zip(ids, x)]


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_equals_all_pairs(spark, block_rows):
    rows = families(block_rows)
    assert results(spark, rows, block_rows=block_rows) == by_all_pairs(rows)


def test_no_block_is_shuffled_for_each_pair(spark, monkeypatch):
    plans, write = {}, vector_dedup.written

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(vector_dedup, "written", kept)
    rows = families(3)
    assert results(spark, rows, block_rows=40) == by_all_pairs(rows)
    _, compared = plans["vector-links"].split("InArrow", 1)
    assert "Exchange" not in compared


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]),
        (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 0.0]), (9, [1e300, 1e290]), (10, [0.0, 1e-310]),
        (11, [3.0]), (-4, [0.0, 5.0]),
    ]
    assert results(spark, rows) == by_all_pairs(rows)


@pytest.mark.parametrize("rows", [[], [(3, None)], [(3, [1.0])]])
def test_few_rows(spark, rows):
    assert results(spark, rows) == by_all_pairs(rows)


@pytest.mark.parametrize("spread", [0.0, 0.02, 0.04, 0.3])
def test_trees_find_every_link(spread):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 16)) * spread + rng.normal(size=(10, 16))[rng.integers(0, 10, 500)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    order, balls = cover_tree(x)
    assert sorted(order) == list(range(500))
    x = x[order]
    y, near = x[:200], x @ x[:200].T >= 0.95
    first, other = cover_tree(y)
    links = Links(x, y[first], 0.95)
    links.find(balls, other)
    assert links.of_x.tolist() == near.sum(axis=1).tolist()
    assert links.of_y.tolist() == near.sum(axis=0)[first].tolist()


def test_balls_hold_their_members():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 5))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    order, balls = cover_tree(x)
    x = x[order]
    for first, size, radius, part, parts in zip(*balls):
        away = np.linalg.norm(x[first : first + size] - x[first], axis=1)
        assert away.max() <= radius + 1e-7
        if parts > 1:
            inner = slice(part, part + parts)
            assert balls.first[inner][0] == first and balls.size[inner].sum() == size
            assert balls.radius[inner].max() <= max(radius, 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_vectors(spark, folder):
    found = run_near_duplicate_vectors(spark, data_dir(folder)).collect()
    given = read_input(spark, data_dir(folder), "embeddings").collect()
    rows = [(r.vec_id, r.embedding) for r in given]
    assert sorted((tuple(r) for r in found), key=str) == by_all_pairs(rows)


def test_cosines_next_to_the_least_one():
    rng = np.random.default_rng(9)
    x = np.linalg.qr(rng.normal(size=(256, 256)))[0][:200]
    cosine = 0.95 + np.array([1e-9, -1e-9, 1e-12, -1e-12])[np.arange(100) % 4][:, None]
    x[100:] = cosine * x[:100] + np.sqrt(1 - cosine**2) * x[100:]
    order, balls = cover_tree(x)
    links = Links(x[order], None, 0.95)
    links.find(balls, balls)
    assert links.of_x[np.argsort(order)].tolist() == [2, 1] * 100


def test_single_vectors_are_compared_once(monkeypatch):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(2000, 64))
    x[:40] = x[0] + rng.normal(size=(40, 64)) * 0.6
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    order, balls = cover_tree(x)
    settled, compared = Links._settled, []

    def counted(links, a, b):
        compared.append(len(a.size) * len(b.size))
        return settled(links, a, b)

    monkeypatch.setattr(Links, "_settled", counted)
    links = Links(x[order], None, 0.95)
    links.find(balls, balls)
    assert links.of_x.tolist() == (x[order] @ x[order].T >= 0.95).sum(axis=1).tolist()
    assert sum(compared) < 1.3 * len(x) ** 2

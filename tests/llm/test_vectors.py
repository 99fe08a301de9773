"""Links between vectors and hard negatives, compared with plain calculation over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.hard_negatives import hard_negatives, spanning_tree
from quayside.llm.similar_vectors import Rounded, near_duplicates, possible_links, unit_rows

SCHEMA = "vec_id long, embedding array<float>, label int, links string, score string"
INF = float("inf")


def clustered(seed, count, width=12, copies=0.05):
    """Vectors of which many are close to each other, some at the threshold's edge."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 8, width))
    vectors = centres[rng.integers(0, len(centres), count)] + rng.choice([0.05, 0.35, 1.0], count)[:, None] * rng.normal(size=(count, width))
    vectors[: int(count * copies)] = vectors[-1]
    return vectors.astype(np.float32)


def table(spark, vectors, labels=None, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    labels = [0] * len(vectors) if labels is None else labels
    held = [None if v is None else [None if x is None else float(x) for x in v] for v in vectors]
    return spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in zip(ids, held, labels)], SCHEMA)


def plain_links(ids, vectors, threshold):
    """Number of links and smallest reachable id, by all cosines."""
    usable = [v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    width = max(len(v) for v, fine in zip(vectors, usable) if fine)
    filled = np.array([np.pad(np.array(v, float), (0, width - len(v))) if fine else np.zeros(width) for v, fine in zip(vectors, usable)])
    norms = np.sqrt((filled**2).sum(axis=1))
    norms[norms == 0] = 1
    linked = (filled @ filled.T / norms[:, None] / norms[None, :]) >= threshold
    np.fill_diagonal(linked, False)
    reach = np.array(ids)
    while True:
        further = np.minimum(reach, np.where(linked, reach[None, :], reach.max()).min(axis=1))
        if (further == reach).all():
            return {i: (int(n), int(low)) for i, n, low in zip(ids, linked.sum(axis=1), reach)}
        reach = further


@pytest.mark.parametrize("group_numbers", [1 << 22, 600])
def test_links_equal_those_of_all_pairs(spark, group_numbers):
    vectors = clustered(1, 500)
    ids = np.random.default_rng(2).permutation(500).tolist()
    found = near_duplicates(table(spark, vectors, ids=ids), 0.9, group_numbers).collect()
    want = plain_links(ids, vectors, 0.9)
    assert sum(n for n, _ in want.values()) > 1000
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_odd_vectors_have_no_links(spark):
    vectors = [[1, 0], [2, 0, 0], None, [], [0, 0], [1, None], [1, float("nan")], [INF, 1], [1e38, 1e30], [1e-38, 0], [-1, 0]]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicates(table(spark, vectors)).collect()}
    alike = {0, 1, 8, 9}
    assert found == {i: (3, 0) if i in alike else (0, i) for i in range(len(vectors))}


def test_rows_that_share_an_id_or_have_none_stay_apart(spark):
    found = near_duplicates(table(spark, [[1, 0], [1, 0], [0, 1], [0, 1], [1, 1]], ids=[7, 7, None, 3, None])).collect()
    rows = sorted(((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in found), key=str)
    assert rows == sorted([(7, 1, 7, True)] * 2 + [(None, 1, 3, False), (3, 1, 3, True), (None, 0, None, True)], key=str)


def test_no_vectors(spark):
    assert near_duplicates(table(spark, [])).collect() == []
    assert hard_negatives(table(spark, []), F.col("vec_id") % 2 == 0).collect() == []


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_rounding_bounds_lose_no_pair(width):
    rng = np.random.default_rng(width)
    a = rng.normal(size=(300, width)) * rng.choice([0.01, 1, 50], (300, width), p=[0.45, 0.5, 0.05])
    units = unit_rows(np.concatenate([a, a + 0.3 * np.abs(a) * rng.normal(size=a.shape)]))
    cosines = units @ units.T
    for threshold in (0.3, 0.9, 0.99):
        possible = possible_links(Rounded(units), Rounded(units), threshold)
        assert not ((cosines >= threshold) & ~possible).any()
        assert possible.sum() < 2 * (cosines >= threshold - 0.1).sum()


def test_spanning_tree_is_minimal():
    points = np.random.default_rng(3).integers(-9, 9, (40, 3)).astype(float)
    tree = spanning_tree(points)
    reached = set()
    for anchor, parent, distance in tree:
        assert parent in reached or (parent == -1 and not reached)
        assert parent == -1 or distance == pytest.approx(np.linalg.norm(points[anchor] - points[parent]))
        reached.add(anchor)
    edges = sorted((np.linalg.norm(points[i] - points[j]), i, j) for i in range(40) for j in range(i))
    group, total = list(range(40)), 0.0
    for length, i, j in edges:
        if group[i] != group[j]:
            total += length
            group = [group[j] if g == group[i] else g for g in group]
    assert sum(distance for _, _, distance in tree) == pytest.approx(total)


def plain_negatives(ids, vectors, labels, every, positives=5, negatives=10):
    whole = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64)
    scores, found = whole @ whole.T, set()
    for a in range(len(ids)):
        if ids[a] % every:
            continue
        order = sorted((b for b in range(len(ids)) if b != a), key=lambda b: (-scores[a, b], ids[b]))
        for p in [b for b in order if labels[b] == labels[a]][:positives]:
            top = int(scores[a, p])
            inside = [b for b in order if labels[b] != labels[a] and 30 * top <= 100 * scores[a, b] <= 90 * top]
            found |= {(ids[a], ids[p], k + 1, ids[b], top, int(scores[a, b])) for k, b in enumerate(inside[:negatives])}
    return found


@pytest.mark.parametrize("groups", [None, (3, 5)])
def test_negatives_equal_those_of_all_scores(spark, groups):
    rng = np.random.default_rng(4)
    vectors = clustered(5, 400, width=6)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[100:130] = vectors[100]  # ties
    labels, ids = rng.integers(0, 4, 400).tolist(), rng.permutation(400).tolist()
    found = hard_negatives(table(spark, vectors, labels, ids), F.col("vec_id") % 10 == 0, groups=groups).collect()
    want = plain_negatives(ids, vectors, labels, 10)
    assert len(found) == len(want) > 500
    assert {tuple(r) for r in found} == want


def test_rows_without_a_vector_or_label_are_no_negatives(spark):
    vectors = [[1, 0], [1, 0], [0.5, 0], None, [0.5, None], [0.5, float("nan")], [INF, 0], [0.5, 0], [1e30, 0], []]
    labels = [1, 1, 2, 2, 2, 2, 2, None, 2, 2]
    found = hard_negatives(table(spark, vectors, labels), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 256 * 256, 128 * 256)]

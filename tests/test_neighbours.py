import numpy as np
import pytest

from tally.operators import neighbours
from tally.operators.neighbours import nearest_neighbours


def check(rows, vectors, k, least_right):
    """Every row against an exact search: its similarity, and whether it is among the nearest."""
    by_id = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in vectors}
    found, right = {}, 0
    for r in rows:
        found.setdefault(r.vec_id, []).append(r)
    for vec_id, own in by_id.items():
        similar = sorted((float(own @ v) for i, v in by_id.items() if i != vec_id and len(v) == len(own)), reverse=True)[:k]
        mine = sorted(found.pop(vec_id, []), key=lambda r: r.neighbour_rank)
        assert [r.neighbour_rank for r in mine] == list(range(1, len(similar) + 1))
        assert len({r.neighbour_id for r in mine} - {vec_id}) == len(mine)
        for r in mine:
            assert r.similarity == pytest.approx(own @ by_id[r.neighbour_id], abs=1e-5)
            right += r.similarity >= similar[-1] - 1e-5
        assert all(a.similarity >= b.similarity for a, b in zip(mine, mine[1:]))
    assert not found and right >= least_right * len(rows)


@pytest.mark.parametrize("list_vectors, part_vectors", [(4_000, 8_000), (40, 60)])
def test_neighbours_against_an_exact_search(spark, monkeypatch, list_vectors, part_vectors):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", list_vectors)
    monkeypatch.setattr(neighbours, "PART_VECTORS", part_vectors)
    random = np.random.default_rng(1)
    groups = random.normal(size=(12, 8))
    vectors = [(i, (groups[i % 12] + random.normal(size=8) * 0.4).tolist()) for i in range(400)]
    vectors += [(1000 + i, [1.0] * 8) for i in range(60)]  # copies of one vector
    vectors += [(2000 + i, random.normal(size=3).tolist()) for i in range(5)] + [(3000, [2.0])]
    odd = [(5001, None), (5002, []), (5003, [0.0] * 8), (5004, [1.0, None]), (5005, [float("nan")] * 8), (5006, [float("inf"), 1.0])]
    frame = spark.createDataFrame([(*v, 0) for v in vectors + odd], "vec_id long, embedding array<float>, label int")
    check(nearest_neighbours(frame, k=10).collect(), vectors, 10, 1.0 if list_vectors > 500 else 0.9)


def test_an_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []

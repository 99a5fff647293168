"""Hard negatives against comparing every anchor with every row."""

import itertools

import numpy as np
import pytest

from tidepool.llm import hard_negatives
from tidepool.llm.hilbert import positions

KINDS = "vec_id long, label int, vector array<long>, anchor boolean, score string, block int"


def brute(rows, positives=5, negatives=5, percent=80):
    rows = {i: (label, v) for i, label, v, _ in rows if None not in (i, label, v)}
    out = []
    for anchor, (label, vector) in rows.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other)
                        for i, (other, v) in rows.items() if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [x for x in scored if x[2] != label and percent * -p <= 100 * -x[0] <= 100 * -p]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def found(spark, rows, **options):
    frame = spark.createDataFrame([(*row, "s", 1) for row in rows], KINDS).repartition(3)
    return sorted(map(tuple, hard_negatives.mine(frame, **options).collect()))


def made_up_rows(n, size, labels=4, spread=20):
    r = np.random.default_rng(n)
    centres = r.integers(-40, 40, (12, size))
    vectors = centres[r.integers(12, size=n)] + r.integers(-spread, spread + 1, (n, size))
    return [(i, int(r.integers(labels)), v.tolist(), i % 10 == 0) for i, v in enumerate(vectors)]


def test_negatives_match_comparing_all(spark):
    rows = made_up_rows(3000, 6)
    copies = [(3000 + i, i % 3, rows[10][2], i % 10 == 0) for i in range(40)]  # ties
    odd = [(None, 1, rows[0][2], False), (5000, None, rows[0][2], True), (5010, 1, None, True), (5020, 2, [3], True),
           (5030, 2, [], True), (5040, 9, rows[0][2], True), (5050, 1, [10**8] * 6, True), rows[20]]
    assert found(spark, [*rows, *copies, *odd]) == brute([*rows, *copies, *odd])


def test_other_numbers_of_results(spark):
    rows = made_up_rows(300, 3, labels=2)
    assert found(spark, rows, positives=2, negatives=7, least_percent=95) == brute(rows, 2, 7, 95)


def test_anchors_sent_in_several_turns(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SENT", 12)
    rows = made_up_rows(400, 3)
    assert found(spark, rows) == brute(rows)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1, 2], True)], [(1, 1, [1], False), (2, 2, [1], False)]])
def test_tables_without_results(spark, rows):
    assert found(spark, rows) == []


def test_zone_maps_spare_far_blocks():
    # Two blocks far apart: the second cannot reach what the first already gave.
    anchors = hard_negatives.Anchors(np.array([0]), np.array([1]), np.array([[10, 0]]), np.full((1, 1), 0),
                                     np.full((1, 1), hard_negatives.MOST))
    search = hard_negatives.Search(anchors, True, 2)
    near = np.array([[9, 1], [8, 2], [7, 3]])
    assert search.reached(near.min(0), near.max(0), 1, 1).tolist() == [0]
    search.read(np.array([0]), np.array([1, 2, 3]), np.array([1, 1, 1]), near)
    assert search.found[1].tolist() == [90, 80]
    assert search.reached(np.array([-5, 0]), np.array([7, 900]), 1, 1).tolist() == []
    assert search.reached(np.array([-5, 0]), np.array([8, 0]), 1, 1).tolist() == [0]
    assert search.reached(near.min(0), near.max(0), 2, 3).tolist() == []


@pytest.mark.parametrize("size, bits", [(1, 3), (2, 4), (3, 2), (6, 2)])
def test_curve_visits_every_cell_by_single_steps(size, bits):
    grid = np.array(list(itertools.product(range(1 << bits), repeat=size)))
    order = sorted(range(len(grid)), key=[p.tobytes() for p in positions(grid, bits)].__getitem__)
    assert set(np.abs(np.diff(grid[order], axis=0)).sum(1).tolist()) == {1}

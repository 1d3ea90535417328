"""Hard negatives on small sets of vectors against a plain search; the Hilbert curve step by step."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispensary.llm import negatives
from dispensary.llm.negatives import curve_keys, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, place string"


def plain(rows, is_anchor):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in rows)
    scaled = np.array([list(r[1]) + [0.0] * (width - len(r[1])) for r in rows], np.float32).astype(np.float64)
    scaled, out = np.floor(256 * scaled), []
    for i, anchor in enumerate(rows):
        if not is_anchor(anchor[0]):
            continue
        scores = (scaled @ scaled[i]).astype(int).tolist()
        ranked = sorted((-s, r[0], r[2]) for s, r in zip(scores, rows) if r[0] != anchor[0])
        for positive in [r for r in ranked if r[2] == anchor[2]][:5]:
            fits = [r for r in ranked if r[2] != anchor[2] and 50 * -positive[0] <= 100 * -r[0] <= 95 * -positive[0]]
            out += [(anchor[0], positive[1], n + 1, r[1], -positive[0], -r[0]) for n, r in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (5, 2)])
def test_curve_goes_through_all_cells_in_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = curve_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    steps = np.diff(cells[sorted(range(len(cells)), key=keys.__getitem__)], axis=0)
    assert (np.abs(steps).sum(1) == 1).all()


def test_equals_a_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = []
    for vec_id in range(900):
        vector = centres[vec_id % 6] + rng.normal(size=8) * 0.4
        rows.append((vec_id, (vector / np.linalg.norm(vector)).tolist(), int(rng.integers(3)) if vec_id % 3 else 1, "x", "y"))
    rows += [(1000 + i, rows[7][1], i % 2, "x", "y") for i in range(40)]  # ties
    rows += [(2000, None, 1, "x", "y"), (2010, [0.1, None], 1, "x", "y"), (2020, [float("nan")] * 8, 1, "x", "y")]
    rows += [(2030, [0.0] * 8, 1, "x", "y"), (2040, rows[0][1], None, "x", "y"), (2050, [0.5, 0.5], 2, "x", "y"), (2060, [], 2, "x", "y")]
    want = plain(rows, lambda vec_id: vec_id % 10 == 0)
    # Small blocks, so that several blocks, sets of anchors and lanes meet.
    for name, value in {"BLOCK_ROWS": 16, "ANCHOR_ROWS": 20, "LANE_BLOCKS": 8, "SLICE_ROWS": 7}.items():
        monkeypatch.setattr(negatives, name, value)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == want


def test_bounds_hold_all_scores_of_a_block():
    rng = np.random.default_rng(1)
    vectors, anchors = rng.integers(-99, 99, (50, 6)), rng.integers(-99, 99, (9, 6)).astype(float)
    group = negatives.Anchors.__new__(negatives.Anchors)
    group.vectors = anchors
    least, most = group.bounds(vectors.min(0)[None], vectors.max(0)[None])
    scores = anchors @ vectors.T
    assert (least[:, 0] <= scores.min(1)).all() and (scores.max(1) <= most[:, 0]).all()


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0

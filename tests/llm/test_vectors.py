"""Linked vectors against the products of all pairs."""

import numpy as np

from dispensary.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, unit string"


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    rows = [(n, (centres[n % 12] + rng.standard_normal(16) * 0.15 * (n % 3)).tolist(), int(n % 5 == 0)) for n in range(400)]
    rows += [(400 + n, rows[0][1], rows[0][2]) for n in range(30)] + [(430, (2 * np.array(rows[1][1])).tolist(), rows[1][2])]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None, 1.0], 1), (504, rows[0][1], None), (505, [], 1)]
    sound = [(key, np.array(x, np.float32).astype(float), label) for key, x, label in rows if key < 500]
    unit = np.array([x / np.linalg.norm(x) for _, x, _ in sound])
    label = np.array([x[2] for x in sound])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    reach = np.arange(len(sound))
    for _ in range(len(sound)):
        reach = np.array([reach[row].min() for row in linked])
    want = {key: (int(linked[n].sum()) - 1, sound[reach[n]][0]) for n, (key, _, _) in enumerate(sound)}
    want |= {key: (0, key) for key, _, _ in rows if key >= 500}
    found = vectors.near_vectors(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trees_take_little_more_room_than_their_vectors(spark):
    stored = np.random.default_rng(6).standard_normal((300, 64)).astype(np.float32)
    classes = spark.createDataFrame([(n, "x", 256, x.tobytes(), 1, 0) for n, x in enumerate(stored)], "id long, label string, width int, vector binary, copies long, cell int")
    [block] = vectors.in_blocks(classes, "f4").collect()
    assert len(block.tree) < 1.5 * stored.nbytes
    tree = vectors.CoverTree.unpacked(bytes(block.tree))
    whole = vectors.CoverTree.of(vectors.units(stored), np.arange(300), np.ones(300, int))
    assert sorted(tree.ids) == list(range(300)) and np.allclose(tree.vectors, vectors.units(stored)[tree.ids])
    assert [len(x[1]) for x in tree.levels] == [len(x[1]) for x in whole.levels]

import numpy as np

from stripeforge.llm import embeddings
from stripeforge.llm.embeddings import link_embeddings, minimal_vectors, nearest_lattice_points

SCHEMA = "vec_id long, embedding array<float>, label int, copies string"


def brute_force(rows):
    """Links and components by comparing all pairs."""
    units = {}
    for i, v, label in rows:
        x = np.array([np.nan if c is None else c for c in (v or [np.nan])], np.float32).astype(float)
        if i is not None and label is not None and np.isfinite(x).all() and x.any():
            x = x / np.abs(x).max()
            units[i] = (label, x / np.sqrt((x * x).sum()))
    ids = sorted(units)
    labels, matrix = np.array([units[i][0] for i in ids]), np.array([units[i][1] for i in ids])
    links = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    low = np.arange(len(ids))
    for _ in ids:
        low = np.minimum(low, np.where(links, low, len(ids)).min(axis=1))
    out = {i: (0, i, True) for i, _, _ in rows if i is not None}
    out.update({i: (int(links[k].sum()), ids[low[k]], low[k] == k) for k, i in enumerate(ids)})
    return out


def test_lattice():
    points = np.random.default_rng(0).normal(size=(500, 8)) * 3
    nearest = nearest_lattice_points(points)
    around = nearest[:, None] + minimal_vectors()
    assert minimal_vectors().shape == (240, 8) and ((minimal_vectors() ** 2).sum(axis=1) == 8).all()
    assert ((nearest.sum(axis=1) % 4 == 0) & (np.ptp(nearest % 2, axis=1) == 0)).all()
    own = ((points - nearest / 2) ** 2).sum(axis=1)
    assert (own <= ((points[:, None] - around / 2) ** 2).sum(axis=2).min(axis=1) + 1e-9).all() and own.max() <= 1 + 1e-9


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(4)
    rows, centre = [], rng.normal(size=(30, 64))
    for i in range(900):
        k = min(int(rng.integers(0, 60)), 29)
        v = centre[k] + rng.normal(size=64) * rng.choice([0, 0.05, 0.1, 0.15]) if k < 29 or i % 2 else rng.normal(size=64)
        rows.append((i * 7, [float(x) for x in v * rng.choice([1, 2])], int(i % 9 == 0)))
    rows += [(10_000 + i, rows[3][1], rows[3][2]) for i in range(50)]
    rows += [(1, None, 1), (2, [0.0] * 64, 1), (3, [float("nan")] * 64, 1), (4, [None] + [1.0] * 63, 1),
             (5, [float("inf")] + [1.0] * 63, 1), (6, rows[3][1], None), (None, rows[3][1], 0), (8, [], 1)]
    got = link_embeddings(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    want = brute_force(rows)
    assert max(w[0] for w in want.values()) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id is not None} == want


def test_vectors_of_different_lengths(spark):
    rows = [(1, [1.0, 0.0, 0.0], 0), (2, [1.0, 0.0, 0.0, 0.0], 0), (3, [2.0, 0.01, 0.0], 0), (4, [3.0, 0.0, 0.0, 0.02], 0),
            (5, [1.0] * 5, 0), (6, [1.0] * 7, 0), (7, [1.0], 0), (8, [5.0], 0)]
    got = link_embeddings(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).coalesce(1)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        1: (1, 1), 2: (1, 2), 3: (1, 1), 4: (1, 2), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7)}


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0

"""Groups of images that look alike, against comparing all pairs, and splits that keep them together."""

from collections import Counter, defaultdict

import numpy as np
from compare import spark_rows

from stripeforge.functions import pixels as px
from stripeforge.operators.similar_images import SIMILAR, gray_cells, similar_groups
from stripeforge.operators.split import stratum_quotas
from stripeforge.plans import images, split


def brute_force(cells: dict, limit=SIMILAR):
    """Least name that chains of similar images reach from each image."""
    names, group = sorted(cells), {}
    table = np.array([cells[n] for n in names])
    for k, name in enumerate(names):
        todo = [] if name in group else [k]
        while todo:
            one = todo.pop()
            if names[one] not in group:
                group[names[one]] = name
                todo += np.flatnonzero(np.abs(table - table[one]).mean(1) <= limit).tolist()
    return group


def made_cells():
    """Chains of images just within the limit, groups of equal ones, and pairs just beyond the limit."""
    rng, cells = np.random.default_rng(1), {}
    for k in range(150):
        cells[f"a{k}"] = rng.uniform(0, 255, 64)
        step = rng.choice([-1.0, 1.0], 64) * rng.dirichlet(np.ones(64)) * 64
        for j, apart in enumerate((3.9, 7.7, 11.9)[:k % 4]):
            cells[f"b{k}-{j}"] = cells[f"a{k}"] + step * apart
    one = rng.uniform(0, 255, 64)
    cells |= {f"same{k:04d}": one for k in range(700)}
    cells |= {f"near{k:04d}": one + rng.uniform(-3, 3, 64) for k in range(700)}
    return cells


def test_groups_equal_comparing_all_pairs(spark):
    cells = made_cells()
    rows = [(n, c.tolist()) for n, c in cells.items()] + [("broken", None)]
    got = {r.dsc_file: r.group_id for r in similar_groups(spark.createDataFrame(rows, "dsc_file string, cells array<double>").repartition(5)).collect()}
    expected = brute_force(cells)
    assert set(got) == set(cells)
    missed = [n for n in cells if got[n] != expected[n]]
    assert len(missed) <= 4 and all(got[n] > expected[n] for n in missed)  # links may be missed, never made up


def test_cells_are_means_of_equal_parts(spark):
    rng = np.random.default_rng(2)
    rows, expected = [], {}
    for name, (h, w, c) in {"a": (8, 16, 1), "b": (5, 11, 3), "c": (21, 9, 4)}.items():
        pixels = rng.integers(0, 256, (h, w, c), np.uint8)
        rows.append((name, h, w, c, pixels.tobytes()))
        gray = px.to_rgb(pixels).mean(2)
        expected[name] = np.kron(gray, np.ones((8, 8))).reshape(8, h, 8, w).mean((1, 3)).ravel()
    rows.append(("short", 4, 4, 1, b"123"))
    got = {r.dsc_file: r.cells for r in gray_cells(spark.createDataFrame(
        rows, "dsc_file string, height int, width int, n_channels int, data binary")).collect()}
    assert got.pop("short") is None
    assert all(np.allclose(got[n], expected[n]) for n in expected)


def test_split_keeps_similar_images_together(spark, mid_dir):
    rows = images.split_similar_images(spark, mid_dir, limit=9.0).collect()
    assert spark_rows(images.split_similar_images(spark, mid_dir, limit=9.0)) == sorted(map(tuple, rows))
    catalog = split.catalog(spark, mid_dir)
    assert sorted(r.dsc_file for r in rows) == sorted(r.dsc_file for r in catalog.select("dsc_file").collect())
    groups = defaultdict(list)
    for r in rows:
        groups[r.group_id].append(r)
    assert max(map(len, groups.values())) > 1
    assert all(len({r.dataset for r in g}) == 1 and min(r.dsc_file for r in g) == name for name, g in groups.items())
    together = Counter((r.diagnosis, r.resolution) for g in groups.values() if len(g) > 1 for r in g)
    counts = Counter((r.diagnosis, r.resolution, r.dataset) for r in rows)
    for q in stratum_quotas(catalog).collect():
        stratum = q.diagnosis, q.resolution
        for dataset in ("val", "test"):
            assert abs(counts[*stratum, dataset] - q[dataset]) <= together[stratum]

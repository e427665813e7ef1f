"""Jobs whose answer SQL cannot state: sketches checked against exact ranks and
counts, pixel jobs against the kernels applied to every raster by hand."""

import math

import numpy as np
import pytest

from compare import duck
from stripeforge.functions import pixels as px
from stripeforge.plans import archive, images, profile
from stripeforge.plans.catalog_sql import CATALOG_CTES


def _within_rank(values, v, q, tolerance=0.01):
    ordered = sorted(values)
    exact = math.ceil(q * len(ordered))
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return ranks and min(abs(k - exact) for k in ranks) <= tolerance * len(ordered)


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_latency_quantiles(spark, tables):
    con = duck(tables)
    rows = con.sql("""SELECT resource, duration_ms FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM fetch_log) WHERE rn = 1
        AND status IS NOT NULL""").fetchall()
    by_resource = {}
    for resource, d in rows:
        by_resource.setdefault(resource, []).append(d)
    got = {r.resource: r for r in archive.fetch_latency_quantiles(spark, tables).collect()}
    assert set(got) == set(by_resource)
    for resource, values in by_resource.items():
        for q, v in ((0.5, got[resource].p50), (0.9, got[resource].p90), (0.99, got[resource].p99)):
            assert _within_rank(values, v, q)


def test_size_quantiles(spark, tables):
    values = [r[0] for r in duck(tables).sql(CATALOG_CTES + "SELECT sqrt_area FROM catalog").fetchall()]
    for row in profile.approx_size_quantiles(spark, tables).collect():
        assert _within_rank(values, row.value, row.q)


def test_fetched_images_per_day(spark, tables):
    exact = dict(duck(tables).sql("""
        SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT image_id) FROM fetch_log
        WHERE resource = 'description' AND status = 200 GROUP BY 1""").fetchall())
    got = {r.day: r.images for r in archive.approx_fetched_images(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.06 * n


def _rasters(spark, tables):
    out = {}
    for r in images.rasters(spark, tables).collect():
        valid = r.height > 0 and r.width > 0 and r.n_channels in (1, 3, 4) \
            and len(r.data) == r.height * r.width * r.n_channels
        if valid:
            out[r.origin] = px.to_rgb(px.from_bytes(r.data, r.height, r.width, r.n_channels))
    return out


PREPARED = {
    "to_rgb": (images.to_rgb, lambda i: i),
    "to_landscape": (images.to_landscape, px.to_landscape),
    "pad_small": (images.pad_small, lambda i: px.pad_small(px.to_landscape(i), 20)),
    "shrink_large": (images.shrink_large, lambda i: px.shrink_large(px.to_landscape(i), 20)),
    "rotate_images": (images.rotate_images, lambda i: px.rotate(px.prepare(i, 20), 22.5)),
    "center_crop": (images.center_crop, lambda i: px.center_crop(px.prepare(i, 20), 10, 20)),
}


@pytest.mark.parametrize("name", sorted(PREPARED))
def test_pixel_jobs_equal_kernels(spark, small_dir, name):
    job, kernel = PREPARED[name]
    want = {o: np.ascontiguousarray(kernel(i)) for o, i in _rasters(spark, small_dir).items()}
    got = {r.origin: r for r in job(spark, small_dir).collect()}
    assert set(got) == set(want)
    for origin, image in want.items():
        row = got[origin]
        assert (row.height, row.width) == image.shape[:2] and row.data == image.tobytes()


def test_flip_and_normalize_jobs(spark, small_dir):
    want = _rasters(spark, small_dir)
    flips = {(r.origin, r.flip): r.data for r in images.flip_variants(spark, small_dir).collect()}
    assert len(flips) == 4 * len(want)
    for origin, image in want.items():
        for name in ("f0", "f1", "f2", "f3"):
            assert flips[(origin, name)] == np.ascontiguousarray(px.flip(image, name)).tobytes()
    for r in images.normalize_pixels(spark, small_dir).collect():
        image = want[r.origin]
        assert r.shape == [image.shape[0], image.shape[1], 3]
        assert r["values"] == (image.reshape(-1) / 255.0).tolist()

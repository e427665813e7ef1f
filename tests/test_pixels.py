"""Pixel kernels on small formula-built images, and the same kernels run by Spark."""

import numpy as np

from stripeforge.functions import pixels as px
from stripeforge.operators import images as img


def rows(values):
    """A 1-channel image from nested rows, as (height, width, 1)."""
    return np.array(values, dtype=np.uint8)[:, :, None]


def test_to_landscape_turns_portrait_counter_clockwise():
    out = px.to_landscape(rows([[1, 2], [3, 4], [5, 6]]))
    assert out[:, :, 0].tolist() == [[2, 4, 6], [1, 3, 5]]
    square = rows([[1, 2], [3, 4]])
    assert px.to_landscape(square) is square


def test_flips_are_cumulative_mirrors():
    image = rows([[1, 2], [3, 4], [5, 6]])
    assert px.flip(image, "f1")[:, :, 0].tolist() == [[2, 1], [4, 3], [6, 5]]
    assert px.flip(image, "f2")[:, :, 0].tolist() == [[6, 5], [4, 3], [2, 1]]
    assert px.flip(image, "f3")[:, :, 0].tolist() == [[5, 6], [3, 4], [1, 2]]
    for name in ("f1", "f3"):
        assert np.array_equal(px.flip(px.flip(image, name), name), image)


def test_to_rgb_orders_channels():
    bgr = np.array([[[1, 2, 3]]], dtype=np.uint8)
    assert px.to_rgb(bgr).tolist() == [[[3, 2, 1]]]
    bgra = np.array([[[1, 2, 3, 9]]], dtype=np.uint8)
    assert px.to_rgb(bgra).tolist() == [[[3, 2, 1]]]
    gray = np.array([[[7]]], dtype=np.uint8)
    assert px.to_rgb(gray).tolist() == [[[7, 7, 7]]]


def test_pad_small_centres_and_clips():
    image = np.full((2, 3, 3), 200, dtype=np.uint8)
    out = px.pad_small(image, 4)
    assert out.shape == (4, 4, 3)
    assert out[:, :, 0].tolist() == [[0, 0, 0, 0], [200, 200, 200, 0], [200, 200, 200, 0], [0, 0, 0, 0]]
    wide = np.arange(2 * 6, dtype=np.uint8).reshape(2, 6, 1)
    clipped = px.pad_small(wide, 4)
    assert clipped[1:3, :, 0].tolist() == [[1, 2, 3, 4], [7, 8, 9, 10]]
    assert px.pad_small(image, 2) is image


def test_shrink_large_uses_nearest_neighbour_in_doubles():
    image = np.arange(30 * 33, dtype=np.int64).reshape(30, 33)
    image = (image % 251).astype(np.uint8)[:, :, None]
    out = px.shrink_large(image, 20)
    assert out.shape == (20, int(33 / (30 / 20)), 1)
    for y in range(20):
        for x in range(out.shape[1]):
            sx = int(np.floor((x + 0.5) * 33 / out.shape[1]))
            sy = int(np.floor((y + 0.5) * 30 / 20))
            assert out[y, x, 0] == image[sy, sx, 0]
    same = np.zeros((20, 40, 3), dtype=np.uint8)
    assert px.shrink_large(same, 20) is same


def test_rotate_quarter_turn_on_square_equals_rot90():
    image = (np.arange(6 * 6 * 3) % 251).astype(np.uint8).reshape(6, 6, 3)
    assert np.array_equal(px.rotate(image, 90.0), np.rot90(image, 1))
    assert px.rotate(image, 0.0) is image


def test_rotate_matches_formula_at_oblique_angle():
    image = (np.arange(8 * 12) % 251).astype(np.uint8).reshape(8, 12, 1)
    angle = 22.5
    out = px.rotate(image, angle)
    a = np.radians(angle)
    for y in range(8):
        for x in range(12):
            dx, dy = x + 0.5 - 6.0, y + 0.5 - 4.0
            sx = int(np.floor(round(6.0 + dx * np.cos(a) - dy * np.sin(a), 9)))
            sy = int(np.floor(round(4.0 + dx * np.sin(a) + dy * np.cos(a), 9)))
            want = image[sy, sx, 0] if 0 <= sx < 12 and 0 <= sy < 8 else 0
            assert out[y, x, 0] == want


def test_center_crop_and_rotate_crop_agree():
    image = (np.arange(20 * 26 * 3) % 251).astype(np.uint8).reshape(20, 26, 3)
    crop = px.center_crop(image, 10, 20)
    assert crop.shape == (20, 10, 3)
    assert np.array_equal(crop, image[:, 8:18])
    for angle in (0.0, 22.5, 45.0, 135.0):
        assert np.array_equal(px.rotate_crop(image, angle, 10, 20),
                              px.center_crop(px.rotate(image, angle), 10, 20))


def test_crop_box_outside_image_is_black():
    image = np.full((20, 6, 3), 9, dtype=np.uint8)
    crop = px.center_crop(image, 10, 20)
    assert crop.shape == (20, 10, 3)
    assert crop[:, :2].max() == 0 and crop[:, 8:].max() == 0 and crop[:, 2:8].min() == 9


def test_spark_transforms_match_kernels(spark):
    gray = bytes(range(2 * 3))
    bgr = bytes(range(3 * 2 * 3))
    df = spark.createDataFrame(
        [("a", 3, 2, 1, 0, gray), ("b", 2, 3, 3, 16, bgr), ("bad", 2, 2, 3, 16, b"\x00")],
        "origin string, height int, width int, n_channels int, mode int, data binary")
    rgb = {r.origin: r for r in img.to_rgb(df).collect()}
    assert set(rgb) == {"a", "b"}
    want_a = px.to_rgb(px.from_bytes(gray, 3, 2, 1))
    assert rgb["a"].data == want_a.tobytes() and (rgb["a"].width, rgb["a"].height) == (2, 3)
    flips = img.flip_variants(img.to_rgb(df)).where("origin = 'a'").collect()
    assert sorted(r.flip for r in flips) == ["f0", "f1", "f2", "f3"]
    f2 = [r for r in flips if r.flip == "f2"][0]
    assert f2.data == np.ascontiguousarray(want_a[::-1, ::-1]).tobytes()
    norm = img.normalize_pixels(img.to_rgb(df)).where("origin = 'b'").collect()[0]
    assert norm.shape == [2, 3, 3]
    assert all(0.0 <= v <= 1.0 and abs(v * 255 - round(v * 255)) < 1e-9 for v in norm["values"])


def test_augmented_stripes_equal_kernels_applied_by_hand(spark, small_dir, scratch_dir):
    from stripeforge import presets
    from stripeforge.plans import images as jobs

    stripes = {r.stripe_file: r for r in
               jobs.augment_images(spark, small_dir, out_dir=scratch_dir).collect()}
    attached = jobs.attach_rasters(spark, small_dir).where("status = 'ok'").collect()
    labels = {r.dsc_file: r.lesion_type for r in
              jobs.catalog(spark, small_dir).select("dsc_file", "lesion_type").collect()}
    expected = {}
    for row in attached:
        label = labels[row.dsc_file]
        if not label:
            continue
        angles, flips = presets.variants_for(label)
        image = px.prepare(px.to_rgb(px.from_bytes(row.data, row.height, row.width, row.n_channels)), 20)
        for angle in angles:
            cut = px.center_crop(px.rotate(image, angle), 10, 20)
            for name in flips:
                tenths = int(np.floor(angle * 10))
                key = f"{row.dsc_file}{label[0]}{tenths:04d}{name}.jpg"
                expected[key] = np.ascontiguousarray(px.flip(cut, name)).tobytes()
    assert set(stripes) == set(expected)
    for key, data in expected.items():
        assert stripes[key].data == data and (stripes[key].width, stripes[key].height) == (10, 20)


def test_batches_follow_epoch_order_and_carry_stripe_bytes(spark, small_dir, scratch_dir):
    import hashlib

    from stripeforge.plans import batches as jobs
    from stripeforge.plans import images
    from stripeforge.plans.split import train_manifest

    stripes_path = f"{scratch_dir}/aug/stripes"
    images.augment_images(spark, small_dir, out_dir=f"{scratch_dir}/aug")
    data = {r.stripe_file: r.data for r in spark.read.parquet(stripes_path).collect()}
    train = {r.stripe_file: r.binary_lesion_type for r in train_manifest(spark, small_dir).collect()}
    present = sorted((hashlib.md5(f"42:epoch0:{f}".encode()).hexdigest(), f) for f in train if f in data)
    order = [f for _, f in present]
    full = len(order) // 8
    assembled = {r.batch_id: r for r in jobs.assemble_batches(spark, small_dir, stripes_path=stripes_path,
                                                              out_dir=f"{scratch_dir}/a").collect()}
    assert sorted(assembled) == list(range(full))
    for b, row in assembled.items():
        files = order[b * 8:(b + 1) * 8]
        assert row.files == files
        assert row.y == [train[f] for f in files]
        assert row.stripes == [data[f] for f in files]
    built = {(r.epoch, r.batch_id): r for r in jobs.build_batches(spark, small_dir, stripes_path=stripes_path,
                                                                  out_dir=f"{scratch_dir}/b").collect()}
    assert sorted(built) == [(0, b) for b in range(full)]
    first = built[(0, 0)]
    assert first.shape == [8, 20, 10, 3]
    assert first.x[3] == [v / 255.0 for v in data[order[3]]]


def test_stripes_from_an_index_equal_the_kernels():
    rng = np.random.default_rng(12)
    index = px.SamplingIndex(10, 20, most_bytes=5000)
    for _ in range(3):  # small images, tall ones, and sizes that come again after they were dropped
        for h, w, c in ((5, 6, 1), (30, 41, 3), (64, 20, 4), (20, 20, 3), (19, 80, 1), (1, 1, 3)):
            image = rng.integers(0, 256, (h, w, c), dtype=np.uint8)
            for angle in (0.0, 22.5, 90.0, 112.5):
                expected = px.rotate_crop(px.prepare(px.to_rgb(image), 20), angle, 10, 20)
                assert np.array_equal(index.cut(image, angle), expected)
                white = px.rotate_crop(px.prepare(np.full((h, w, 3), 255, np.uint8), 20), angle, 10, 20)
                assert np.array_equal(index.of(h, w, angle) == 0, white[:, :, 0] == 0)
    assert index.held == sum(i.nbytes for i in index.known.values()) <= 5000

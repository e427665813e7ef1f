"""Image-column operators: Arrow-batched pixel transforms over DataFrames.

Pixels stay in the JVM until a transform needs them. Each operator runs
its NumPy kernels in one ``mapInArrow`` pass, and a chain of steps is fused
into one pass (:func:`transform_images`), so an image crosses to Python
once per chain. Filters and projections are applied before the pass,
since they cannot move through it.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.functions import pixels as px
from stripeforge.operators.balance import spread
from stripeforge.session import ship_package


# Output batches of the pixel kernels are flushed at about this many bytes,
# so a task holds a few full-size stripes at a time, not a whole image's set.
FLUSH_BYTES = 16 * 1024 * 1024


class _Rows:
    """Collects output rows of one schema and hands out bounded Arrow batches."""

    def __init__(self, schema, flush_bytes: int = FLUSH_BYTES):
        self.schema = schema
        self.flush_bytes = flush_bytes
        self._reset()

    def _reset(self):
        self.columns = {name: [] for name in self.schema.names}
        self.size = 0

    def add(self, nbytes: int, **values):
        for name, value in values.items():
            self.columns[name].append(value)
        self.size += nbytes

    def full(self) -> bool:
        return self.size >= self.flush_bytes

    def take(self):
        import pyarrow as pa

        out = pa.RecordBatch.from_pydict(self.columns, schema=self.schema)
        self._reset()
        return out

    def drain(self):
        if self.columns[self.schema.names[0]]:
            yield self.take()


def valid_rasters(rasters: DataFrame) -> DataFrame:
    """Rasters with a positive size and exactly ``height * width * n_channels`` bytes."""
    size = F.col("height").cast("bigint") * F.col("width").cast("bigint") * F.col("n_channels").cast("bigint")
    return rasters.where((F.col("height") > 0) & (F.col("width") > 0)
                         & F.col("n_channels").isin(1, 3, 4)
                         & (F.length("data").cast("bigint") == size))


def _arrow_type(spark_type: str):
    import pyarrow as pa

    return {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(),
            "double": pa.float64(), "binary": pa.binary()}[spark_type]


def _image_kernel(batches, steps, keys, key_types):
    import numpy as np
    import pyarrow as pa

    fields = [pa.field(k, _arrow_type(t)) for k, t in zip(keys, key_types)]
    rows = _Rows(pa.schema(fields + [pa.field("width", pa.int32()), pa.field("height", pa.int32()),
                                     pa.field("data", pa.binary())]))
    for batch in batches:
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            img = px.from_bytes(cols["data"][i], cols["height"][i], cols["width"][i], cols["n_channels"][i])
            for step in steps:
                img = step(img)
            data = np.ascontiguousarray(img).tobytes()
            rows.add(len(data), **{k: cols[k][i] for k in keys}, height=img.shape[0], width=img.shape[1],
                     data=data)
            if rows.full():
                yield rows.take()
    yield from rows.drain()


def transform_images(df: DataFrame, steps: Sequence[Callable], keys: Sequence[str] = ("origin",)) -> DataFrame:
    """Apply pixel ``steps`` in order, in one Python pass per Arrow batch.

    Input columns: ``keys``, ``width``, ``height``, ``n_channels``, ``data``.
    Output: ``keys``, ``width``, ``height``, ``data`` (the last step's pixels).
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    types = [dict(df.dtypes)[k] for k in keys]
    schema = ", ".join(f"{k} {t}" for k, t in zip(keys, types)) + ", width int, height int, data binary"
    src = spread(df.select(*keys, "width", "height", "n_channels", "data"))
    kernel = functools.partial(_image_kernel, steps=list(steps), keys=keys, key_types=types)
    return src.mapInArrow(kernel, schema)


def to_rgb(rasters: DataFrame) -> DataFrame:
    """Valid rasters as RGB: BGR reversed, alpha dropped, gray repeated."""
    return transform_images(valid_rasters(rasters), [px.to_rgb])


def _flip_kernel(batches, flips):
    import numpy as np
    import pyarrow as pa

    rows = _Rows(pa.schema([("origin", pa.string()), ("flip", pa.string()), ("width", pa.int32()),
                            ("height", pa.int32()), ("data", pa.binary())]))
    for batch in batches:
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            img = px.from_bytes(cols["data"][i], cols["height"][i], cols["width"][i], 3)
            for name in flips:
                variant = np.ascontiguousarray(px.flip(img, name))
                data = variant.tobytes()
                rows.add(len(data), origin=cols["origin"][i], flip=name, width=variant.shape[1],
                         height=variant.shape[0], data=data)
                if rows.full():
                    yield rows.take()
    yield from rows.drain()


def flip_variants(rgb: DataFrame, flips: Sequence[str] = ("f0", "f1", "f2", "f3")) -> DataFrame:
    """Each RGB image with its mirror variants, one row per ``flip``."""
    ship_package(rgb.sparkSession)
    kernel = functools.partial(_flip_kernel, flips=list(flips))
    return spread(rgb.select("origin", "width", "height", "data")).mapInArrow(
        kernel, "origin string, flip string, width int, height int, data binary")


def _normalize_kernel(batches):
    import numpy as np
    import pyarrow as pa

    schema = pa.schema([("origin", pa.string()), ("shape", pa.list_(pa.int32())),
                        ("values", pa.list_(pa.float64()))])
    for batch in batches:
        cols = batch.to_pydict()
        # One output batch per image: its doubles are 8 times its bytes.
        for origin, height, width, data in zip(cols["origin"], cols["height"], cols["width"], cols["data"]):
            values = np.frombuffer(data, dtype=np.uint8) / 255.0
            yield pa.RecordBatch.from_arrays(
                [pa.array([origin], pa.string()), pa.array([[height, width, 3]], pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))],
                schema=schema)


def normalize_pixels(rgb: DataFrame) -> DataFrame:
    """Bytes divided by 255 as ``values array<double>`` with ``shape [h, w, 3]``."""
    ship_package(rgb.sparkSession)
    return spread(rgb.select("origin", "width", "height", "data")).mapInArrow(
        _normalize_kernel, "origin string, shape array<int>, values array<double>")


def _augment_kernel(batches, stripe, policy, default):
    import numpy as np
    import pyarrow as pa

    stripe_w, stripe_h = stripe
    index = px.SamplingIndex(stripe_w, stripe_h)
    rows = _Rows(pa.schema([("dsc_file", pa.string()), ("lesion_type", pa.string()), ("angle", pa.float64()),
                            ("flip", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
                            ("data", pa.binary())]))
    for batch in batches:
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            label = cols["lesion_type"][i]
            angles, flips = policy.get(label, default)
            img = px.from_bytes(cols["data"][i], cols["height"][i], cols["width"][i], cols["n_channels"][i])
            for angle in angles:
                stripe_img = index.cut(img, angle)
                for name in flips:
                    data = np.ascontiguousarray(px.flip(stripe_img, name)).tobytes()
                    rows.add(len(data), dsc_file=cols["dsc_file"][i], lesion_type=label, angle=float(angle),
                             flip=name, width=stripe_w, height=stripe_h, data=data)
                    if rows.full():
                        yield rows.take()
    yield from rows.drain()


def augment(images: DataFrame, stripe=presets.STORED_STRIPE_SIZE, policy=presets.VARIANT_POLICY,
            default=presets.DEFAULT_VARIANTS) -> DataFrame:
    """Cut each image into its label's rotated, cropped and flipped stripes.

    Input: ``dsc_file, lesion_type, width, height, n_channels, data`` of
    decodable rasters. Where a stripe's pixels come from is worked out once for
    each image size and angle; flips reuse the cropped stripe. Output: ``dsc_file, lesion_type, angle, flip,
    width, height, data``.
    """
    ship_package(images.sparkSession)
    kernel = functools.partial(_augment_kernel, stripe=tuple(stripe), policy=dict(policy), default=default)
    src = spread(images.select("dsc_file", "lesion_type", "width", "height", "n_channels", "data"))
    return src.mapInArrow(kernel, "dsc_file string, lesion_type string, angle double, flip string, "
                                  "width int, height int, data binary")


def _sum_channels(batches):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        sums = np.zeros((3, 3), np.int64)
        for data in batch.column("data"):
            values = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, 3).astype(np.int64)
            sums += [np.full(3, len(values)), values.sum(axis=0), (values * values).sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(["red", "green", "blue"]), *map(pa.array, sums)],
                                         names=["channel", "n", "total", "squares"])


def channel_moments(stripes: DataFrame) -> DataFrame:
    """``channel, pixels, mean, stddev`` of RGB ``data`` scaled to [0, 1]; whole-number sums, so order does not matter."""
    ship_package(stripes.sparkSession)
    sums = stripes.select("data").mapInArrow(_sum_channels, "channel string, n long, total long, squares long")
    every = sums.groupBy("channel").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "total", "squares")])
    n, total, squares = (F.col(c).cast("double") for c in ("n", "total", "squares"))
    spread_of = F.greatest(F.lit(0.0), squares / n - (total / n) * (total / n))
    channels = stripes.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ("red", "green", "blue")))).alias("channel"))
    return channels.join(every, "channel", "left").select(
        "channel", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pixels"),
        (total / n / 255).alias("mean"), (F.sqrt(spread_of) / 255).alias("stddev"))


def _fill_kernel(batches, stripe, policy, default):
    import pyarrow as pa

    index = px.SamplingIndex(*stripe)
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            angles, flips = policy.get(r["lesion_type"], default)
            for angle in angles:
                share = float((index.of(r["height"], r["width"], angle) == 0).mean())
                rows += [r | {"angle": float(angle), "flip": flip, "fill_share": share} for flip in flips]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("lesion_type", pa.string()), ("width", pa.int32()), ("height", pa.int32()), ("angle", pa.float64()), ("flip", pa.string()),
            ("fill_share", pa.float64())]))


def fill_shares(shapes: DataFrame, stripe=presets.STORED_STRIPE_SIZE, policy=presets.VARIANT_POLICY,
                default=presets.DEFAULT_VARIANTS) -> DataFrame:
    """Share of each stripe that shows no pixel of the image, by image size and label.

    ``shapes`` holds distinct ``lesion_type, width, height``; each comes back with its ``angle, flip, fill_share``.
    """
    ship_package(shapes.sparkSession)
    kernel = functools.partial(_fill_kernel, stripe=tuple(stripe), policy=dict(policy), default=default)
    return spread(shapes.select("lesion_type", "width", "height")).mapInArrow(
        kernel, "lesion_type string, width int, height int, angle double, flip string, fill_share double")

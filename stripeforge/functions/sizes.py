"""Column expressions over image sizes: landscape terms, resolution, area, geometry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stripeforge import presets


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def height_landscape(width="width", height="height") -> Column:
    """The shorter side."""
    return F.least(_c(width), _c(height))


def width_landscape(width="width", height="height") -> Column:
    """The longer side."""
    return F.greatest(_c(width), _c(height))


def resolution_class(width="width", height="height",
                     min_side: int = presets.HI_RES_MIN_SIDE) -> Column:
    """``'hi'`` when the shorter side is at least ``min_side``, else ``'lo'``."""
    return F.when(height_landscape(width, height) >= F.lit(min_side), F.lit("hi")).otherwise(F.lit("lo"))


def sqrt_area(width="width", height="height") -> Column:
    """``floor(sqrt(width * height))``, the product taken in 64 bits."""
    area = _c(width).cast("bigint") * _c(height).cast("bigint")
    return F.floor(F.sqrt(area.cast("double"))).cast("bigint")


def with_size_measures(df, width: str = "width", height: str = "height"):
    """Add ``height_landscape, width_landscape, resolution, sqrt_area``."""
    return (df.withColumn("height_landscape", height_landscape(width, height))
              .withColumn("width_landscape", width_landscape(width, height))
              .withColumn("resolution", resolution_class(width, height))
              .withColumn("sqrt_area", sqrt_area(width, height)))


def _floor_half(x: Column) -> Column:
    """``floor(x / 2)`` for integers, rounding toward minus infinity."""
    return F.floor(x.cast("double") / F.lit(2.0)).cast("bigint")


def geometry_plan(width="width", height="height",
                  stripe=presets.STRIPE_SIZE) -> dict[str, Column]:
    """Stripe geometry from the described size, as named columns.

    The image is turned when portrait, then padded onto a square canvas of
    the stripe height when shorter, or shrunk to that height when taller.
    The canvas is ``floor(w / (h / H))`` wide after shrinking, in doubles in
    that order; the crop box is centred on the canvas.
    """
    stripe_w, stripe_h = stripe
    w0, h0 = _c(width).cast("bigint"), _c(height).cast("bigint")
    turned = h0 > w0
    w = F.when(turned, h0).otherwise(w0)
    h = F.when(turned, w0).otherwise(h0)
    step = (F.when(h < F.lit(stripe_h), F.lit("pad"))
            .when(h > F.lit(stripe_h), F.lit("shrink"))
            .otherwise(F.lit("none")))
    shrunk_w = F.floor(w.cast("double") / (h.cast("double") / F.lit(float(stripe_h)))).cast("bigint")
    canvas_w = (F.when(step == "pad", F.lit(stripe_h).cast("bigint"))
                .when(step == "shrink", shrunk_w).otherwise(w))
    canvas_h = F.when(step == "none", h).otherwise(F.lit(stripe_h).cast("bigint"))
    offset_x = F.when(step == "pad", _floor_half(F.lit(stripe_h) - w))
    offset_y = F.when(step == "pad", _floor_half(F.lit(stripe_h) - h))
    return {
        "turned": turned,
        "step": step,
        "canvas_width": canvas_w,
        "canvas_height": canvas_h,
        "offset_x": offset_x,
        "offset_y": offset_y,
        "crop_left": _floor_half(canvas_w - F.lit(stripe_w)),
        "crop_top": _floor_half(canvas_h - F.lit(stripe_h)),
        "crop_right": _floor_half(canvas_w + F.lit(stripe_w)),
        "crop_bottom": _floor_half(canvas_h + F.lit(stripe_h)),
    }

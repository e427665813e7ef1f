"""Column expressions that name things: stripes, archive URLs, fetched assets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stripeforge import presets


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripe_name(dsc_file="dsc_file", lesion_type="lesion_type", angle="angle",
                flip="flip") -> Column:
    """``<dsc_file><label initial><floor(angle*10), 4 digits><flip>.jpg``.

    One rule for manifests and stripe files alike, e.g. ``Xm0225f3.jpg``.
    """
    tenths = F.floor(_c(angle).cast("double") * F.lit(10.0)).cast("bigint").cast("string")
    return F.concat(_c(dsc_file), F.substring(_c(lesion_type), 1, 1),
                    F.lpad(tenths, 4, "0"), _c(flip), F.lit(".jpg"))


def archive_url(template: str, base: str = presets.ARCHIVE_BASE, **parts) -> Column:
    """``base`` + ``template`` with ``{name}`` holes filled from columns."""
    pieces: list[Column] = [F.lit(base)]
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            pieces.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start > 0:
            pieces.append(F.lit(rest[:start]))
        pieces.append(_c(parts[rest[start + 1:end]]).cast("string"))
        rest = rest[end + 1:]
    return F.concat(*pieces)


def description_url(image_id="image_id", base: str = presets.ARCHIVE_BASE) -> Column:
    return archive_url(presets.DESCRIPTION_PATH, base, image_id=image_id)


def image_url(image_id="image_id", base: str = presets.ARCHIVE_BASE) -> Column:
    return archive_url(presets.IMAGE_PATH, base, image_id=image_id)


def segmentation_list_url(image_id="image_id", base: str = presets.ARCHIVE_BASE) -> Column:
    return archive_url(presets.SEGMENTATION_LIST_PATH, base, image_id=image_id)


def mask_url(seg_id="seg_id", base: str = presets.ARCHIVE_BASE) -> Column:
    return archive_url(presets.MASK_PATH, base, seg_id=seg_id)


def listing_url(limit, offset, base: str = presets.ARCHIVE_BASE) -> Column:
    return archive_url(presets.LISTING_PATH, base, limit=limit, offset=offset)


def content_subtype(content_type="content_type") -> Column:
    """Media subtype of a Content-Type: after the first ``/``, before any ``;``,
    trimmed and lower-cased (``image/jpeg; charset=binary`` gives ``jpeg``)."""
    ct = _c(content_type)
    after_first = F.when(F.instr(ct, "/") > 0,
                         F.substring(ct, F.instr(ct, "/") + 1, F.length(ct)))
    return F.lower(F.trim(F.substring_index(after_first, ";", 1)))


def mask_seg_id(url="url") -> Column:
    """The mask id in a mask URL: between ``segmentation/`` and ``/mask``."""
    return F.regexp_extract(_c(url), r"segmentation/([^/?]+)/mask", 1)

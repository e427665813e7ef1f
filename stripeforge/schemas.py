"""Declared schemas of the landed tables and of the parsed description fields."""

from __future__ import annotations

from pyspark.sql import types as T

ARCHIVE_LISTING = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

DESCRIPTIONS = T.StructType([
    T.StructField("dsc_file", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
])

IMAGE_RASTERS = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

MASK = T.StructType([
    T.StructField("seg_id", T.StringType()),
    T.StructField("skill", T.StringType()),
    T.StructField("created", T.TimestampType()),
])

SEGMENTATIONS = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("masks", T.ArrayType(MASK)),
])

FETCH_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

STORED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

TABLES = {
    "archive_listing": ARCHIVE_LISTING,
    "descriptions": DESCRIPTIONS,
    "image_files": IMAGE_FILES,
    "image_rasters": IMAGE_RASTERS,
    "segmentations": SEGMENTATIONS,
    "fetch_log": FETCH_LOG,
    "stored_files": STORED_FILES,
}

# The description fields the jobs read. Text leaves are parsed as VARIANT so
# that a value of another JSON type can be told apart from a string; sizes
# are parsed as integers, so any other JSON type gives null. Fields not listed
# are skipped by the parser and survive untouched in the raw body.
DESCRIPTION_FIELDS = T.StructType([
    T.StructField("_id", T.VariantType()),
    T.StructField("name", T.VariantType()),
    T.StructField("meta", T.StructType([
        T.StructField("acquisition", T.StructType([
            T.StructField("pixelsX", T.LongType()),
            T.StructField("pixelsY", T.LongType()),
        ])),
        T.StructField("clinical", T.StructType([
            T.StructField("benign_malignant", T.VariantType()),
            T.StructField("diagnosis", T.VariantType()),
            T.StructField("diagnosis_confirm_type", T.VariantType()),
        ])),
    ])),
])

# The catalog written by the catalog job, in column order.
CATALOG = T.StructType([
    T.StructField("dsc_file", T.StringType()),
    T.StructField("img_ext", T.StringType()),
    T.StructField("width", T.LongType()),
    T.StructField("height", T.LongType()),
    T.StructField("lesion_type", T.StringType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("diagnosis_confirm_type", T.StringType()),
    T.StructField("height_landscape", T.LongType()),
    T.StructField("width_landscape", T.LongType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("sqrt_area", T.LongType()),
])

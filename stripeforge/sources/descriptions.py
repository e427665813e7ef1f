"""Scan landed JSON descriptions: current version per file, parsed fields.

A description file may have been landed several times. Its current version
is the row with the latest ``modified_at``; ties go to the greatest body.
Each body is parsed once against the declared field schema in
:data:`stripeforge.schemas.DESCRIPTION_FIELDS`; unknown fields are skipped
by the parser and stay untouched in the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stripeforge import schemas
from stripeforge.operators.balance import spread
from stripeforge.session import small_or_written
from stripeforge.sources.image_folder import list_files, read_named

SCAN_COLUMNS = ("dsc_file", "modified_at", "parse_ok", "image_id", "json_name",
                "pixels_x", "pixels_y", "benign_malignant", "diagnosis",
                "diagnosis_confirm_type")


def current_versions(descriptions: DataFrame, key: str = "dsc_file") -> DataFrame:
    """One row per ``key``: its latest ``(modified_at, body)``.

    ``max`` over the struct orders by time, then by body, and is combined
    map-side before the shuffle, so repeated rows and old versions never
    leave their partition twice.
    """
    latest = F.max(F.struct("modified_at", "body")).alias("_v")
    return (descriptions.select(key, "modified_at", "body")
            .groupBy(key).agg(latest)
            .select(key, "_v.modified_at", "_v.body"))


def _string_leaf(value: Column) -> Column:
    """The text of a VARIANT leaf when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.variant_get(value, "$", "string"))


#: Strict JSON: double quotes only, no NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _ends_with_its_object(body: Column) -> Column:
    """True unless text follows the object in ``body``, for bodies that hold ``}`` before ``]``.

    Inside brackets such a body can pass for a whole array, ``[{...}] ...]``. As
    the value of a member it cannot.
    """
    member = F.from_json(F.concat(F.lit('{"o":'), body, F.lit("}")), "o struct<_id: variant>, _corrupt string",
                         {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"})
    return F.when(body.rlike(r"\}\s*\]"), member["_corrupt"].isNull()).otherwise(F.lit(True))


def parse_description_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``parse_ok`` and the parsed fields the catalog needs to ``df``.

    ``parse_ok`` is true when the body is one JSON object with nothing but white
    space around it. The parser stops after the first value of a text, so the body is
    parsed as the only element of an array, which leaves no room for more text. A field
    that is absent, null, of another JSON type or under a null or absent parent
    is null; ``''`` stays ``''``. Without an object every parsed field is null.
    """
    parsed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(schemas.DESCRIPTION_FIELDS),
                         STRICT_JSON)
    staged = df.withColumn("_a", parsed).withColumn("_j", F.get("_a", F.lit(0)))
    ok = (F.size("_a") == 1) & F.col("_j").isNotNull() & _ends_with_its_object(F.col(body))
    staged = staged.withColumn("parse_ok", F.coalesce(ok, F.lit(False))).drop("_a")

    def field(c: Column) -> Column:
        return F.when(F.col("parse_ok"), c)

    clinical = "_j.meta.clinical"
    return (staged
            .withColumn("image_id", field(_string_leaf(F.col("_j._id"))))
            .withColumn("json_name", field(_string_leaf(F.col("_j.name"))))
            .withColumn("pixels_x", field(F.col("_j.meta.acquisition.pixelsX")))
            .withColumn("pixels_y", field(F.col("_j.meta.acquisition.pixelsY")))
            .withColumn("benign_malignant", field(_string_leaf(F.col(f"{clinical}.benign_malignant"))))
            .withColumn("diagnosis", field(_string_leaf(F.col(f"{clinical}.diagnosis"))))
            .withColumn("diagnosis_confirm_type",
                        field(_string_leaf(F.col(f"{clinical}.diagnosis_confirm_type"))))
            .drop("_j"))


def scan_descriptions(descriptions: DataFrame, keep_body: bool = False) -> DataFrame:
    """Current version of each description file with its parsed fields.

    Each landed row is parsed once, map-side, and the current version is
    chosen by ``max`` over ``(modified_at, body, fields...)``. Parsing before
    the aggregate keeps later filters on parsed fields above it, so the
    optimizer can never copy the parser into a pushed-down predicate. Bodies only
    settle ties, so those of rows without a tie stay where they were read.

    Columns: ``dsc_file, modified_at, parse_ok, image_id, json_name,
    pixels_x, pixels_y, benign_malignant, diagnosis, diagnosis_confirm_type``
    (and ``body`` when ``keep_body``).
    """
    fields = list(SCAN_COLUMNS[2:])
    landed = descriptions.select("dsc_file", "modified_at", "body")
    body = F.col("body")
    if not keep_body:
        ties = small_or_written(landed.groupBy("dsc_file", "modified_at").agg(F.count("*").alias("_rows")).where("_rows > 1"),
                                "description-ties")
        landed = landed.join(ties, ["dsc_file", "modified_at"], "left")
        body = F.when(F.col("_rows").isNotNull(), F.col("body"))
    parsed = parse_description_fields(spread(landed))
    latest = F.max(F.struct("modified_at", body.alias("body"), *fields)).alias("_v")
    current = parsed.groupBy("dsc_file").agg(latest)
    columns = ["dsc_file"] + [F.col(f"_v.{c}").alias(c) for c in SCAN_COLUMNS[1:]]
    if keep_body:
        columns.append(F.col("_v.body").alias("body"))
    return current.select(*columns)


def usable_descriptions(scan: DataFrame) -> DataFrame:
    """Scanned descriptions that can enter the catalog: parsed, with both sizes."""
    return scan.where(F.col("parse_ok") & F.col("pixels_x").isNotNull()
                      & F.col("pixels_y").isNotNull())


def read_description_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed fields of every file in ``folder``, one JSON document per file, keyed by the exact file name.

    Files that hold no valid document, empty ones included, keep a row with ``parse_ok`` false.
    """
    name = F.substring_index("path", "/", -1)
    files = read_named(list_files(spark, folder).select(name.alias("name")), folder)
    return parse_description_fields(files.select(name.alias("dsc_file"), F.col("content").cast("string").alias("body"))).select(
        *[c for c in SCAN_COLUMNS if c != "modified_at"])

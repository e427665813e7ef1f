"""Build the image catalog: match images, flatten metadata, clean labels.

All operators are built-in expressions, so the whole chain from the scanned
descriptions to the catalog is one code-generated stage per side of the
single image join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.functions.sizes import with_size_measures
from stripeforge.sources.descriptions import usable_descriptions
from stripeforge.sources.image_files import file_name

RAW_CATALOG_COLUMNS = ("dsc_file", "img_ext", "width", "height", "lesion_type",
                       "diagnosis", "diagnosis_confirm_type")
CATALOG_COLUMNS = RAW_CATALOG_COLUMNS + ("height_landscape", "width_landscape",
                                         "resolution", "sqrt_area")


def extract_metadata(scan: DataFrame) -> DataFrame:
    """Flat size and clinical columns of each usable description; nulls stay null."""
    return usable_descriptions(scan).select(
        "dsc_file",
        F.col("pixels_x").alias("width"),
        F.col("pixels_y").alias("height"),
        F.col("benign_malignant").alias("lesion_type"),
        "diagnosis",
        "diagnosis_confirm_type",
    )


def fill_unknown(df: DataFrame, columns: Sequence[str] = presets.CLINICAL_COLUMNS,
                 value: str = presets.UNKNOWN) -> DataFrame:
    """Replace null in ``columns`` with ``value``; ``''`` and other text stay."""
    for c in columns:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(value)))
    return df


def image_choices(image_files: DataFrame,
                  extensions: Sequence[str] = presets.IMAGE_EXTENSIONS) -> DataFrame:
    """Best image file per stem: ``stem, img_ext, img_path``.

    Only file names ending in one of ``extensions`` exactly count; the first
    present in the given order wins. Partial aggregation keeps at most one
    candidate per stem and partition before the shuffle.
    """
    name = file_name(F.col("path"))
    files = image_files.select("path", name.alias("_name"))
    ext = F.lit(None).cast("string")
    prio = F.lit(None).cast("int")
    for i, e in reversed(list(enumerate(extensions))):
        hit = F.col("_name").endswith(F.lit(e))
        ext = F.when(hit, F.lit(e)).otherwise(ext)
        prio = F.when(hit, F.lit(i)).otherwise(prio)
    candidates = (files.withColumn("img_ext", ext).withColumn("_prio", prio)
                  .where(F.col("_prio").isNotNull())
                  .withColumn("stem", F.expr("substring(_name, 1, char_length(_name) - char_length(img_ext))")))
    best = F.min(F.struct("_prio", "img_ext", "path")).alias("_best")
    return (candidates.groupBy("stem").agg(best)
            .select("stem", "_best.img_ext", F.col("_best.path").alias("img_path")))


def match_image_files(scan: DataFrame, image_files: DataFrame, keep_path: bool = False,
                      extensions: Sequence[str] = presets.IMAGE_EXTENSIONS) -> DataFrame:
    """Raw seven-column catalog: usable descriptions that have an image file.

    Labels are copied with null replaced by ``'unknown'``; ``''`` and other
    text stay verbatim. The body's own ``name`` plays no part.
    """
    meta = fill_unknown(extract_metadata(scan))
    choices = image_choices(image_files, extensions)
    joined = meta.join(choices, meta["dsc_file"] == choices["stem"], "inner")
    cols = list(RAW_CATALOG_COLUMNS) + (["img_path"] if keep_path else [])
    return joined.select(*cols)


def unmatched_descriptions(scan: DataFrame, image_files: DataFrame,
                           extensions: Sequence[str] = presets.IMAGE_EXTENSIONS) -> DataFrame:
    """Usable descriptions the catalog skips for lack of an image file.

    ``other_files`` counts files whose stem equals the description's name
    exactly; ``reason`` is ``'unsupported_only'`` when there are any, else
    ``'no_file'``.
    """
    from stripeforge.sources.image_files import scan_image_files

    usable = usable_descriptions(scan).select("dsc_file")
    choices = image_choices(image_files, extensions).select(F.col("stem").alias("dsc_file"))
    skipped = usable.join(choices, "dsc_file", "left_anti")
    stems = (scan_image_files(image_files).groupBy("stem")
             .agg(F.count("*").alias("other_files")))
    out = skipped.join(stems, skipped["dsc_file"] == stems["stem"], "left")
    other = F.coalesce(F.col("other_files"), F.lit(0)).cast("bigint")
    return out.select("dsc_file", other.alias("other_files"),
                      F.when(other > 0, F.lit("unsupported_only")).otherwise(F.lit("no_file")).alias("reason"))


def quarantine_descriptions(scan: DataFrame, image_files: DataFrame,
                            extensions: Sequence[str] = presets.IMAGE_EXTENSIONS,
                            keep_body: bool = False) -> DataFrame:
    """Current versions that cannot enter the catalog, with reason and image flag.

    ``reason`` is ``'invalid_json'`` for a body that is not one JSON object,
    else ``'no_size'`` when a size is missing or not an integer.
    ``has_image`` tells whether an accepted image file was waiting.
    """
    reason = (F.when(~F.col("parse_ok"), F.lit("invalid_json"))
              .when(F.col("pixels_x").isNull() | F.col("pixels_y").isNull(), F.lit("no_size")))
    cols = ["dsc_file", "modified_at"] + (["body"] if keep_body else [])
    rejected = scan.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
    stems = image_choices(image_files, extensions).select(F.col("stem").alias("dsc_file"),
                                                          F.lit(True).alias("_img"))
    out = rejected.join(stems, "dsc_file", "left")
    return out.select("dsc_file", "modified_at", "reason",
                      F.coalesce(F.col("_img"), F.lit(False)).alias("has_image"),
                      *(["body"] if keep_body else []))


def lost_records(records: DataFrame, scan: DataFrame, extensions: Sequence[str] = presets.IMAGE_EXTENSIONS,
                 rules=presets.LABEL_RULES) -> DataFrame:
    """``image_id, name, reason`` of archive records that cannot enter the catalog.

    ``records`` holds ``image_id, name, described`` (whether a description is stored) and ``image_file`` (null for none), ``scan``
    the scanned descriptions. The first reason that applies is given: ``no_description``, ``no_image`` (also for
    files of other types), ``invalid_json``, ``no_size`` or ``unknown_label``.
    """
    known = lambda c: F.coalesce(F.col(c), F.lit(presets.UNKNOWN))
    label, _ = rule_lookup(rules, "_label", "_diagnosis")
    state = scan.select("dsc_file", "parse_ok", (F.col("pixels_x").isNull() | F.col("pixels_y").isNull()).alias("_no_size"),
                        known("benign_malignant").alias("_label"), known("diagnosis").alias("_diagnosis"))
    usable = F.lit(False)
    for extension in extensions:
        usable = usable | F.col("image_file").endswith(extension)
    reason = (F.when(~F.col("described") | F.col("parse_ok").isNull(), "no_description")
              .when(~F.coalesce(usable, F.lit(False)), "no_image").when(~F.col("parse_ok"), "invalid_json")
              .when(F.col("_no_size"), "no_size").when(label == presets.UNKNOWN, "unknown_label"))
    return records.join(state, records["name"] == state["dsc_file"], "left").select(
        "image_id", "name", reason.alias("reason")).where("reason IS NOT NULL")


def update_label(df: DataFrame, wrong: str = "malignant", diagnosis: str = "seborrheic keratosis",
                 correct: str = "benign", label: str = "lesion_type",
                 diagnosis_col: str = "diagnosis") -> DataFrame:
    """Set ``label`` to ``correct`` where it equals ``wrong`` and the diagnosis matches."""
    hit = (F.col(label) == F.lit(wrong)) & (F.col(diagnosis_col) == F.lit(diagnosis))
    return df.withColumn(label, F.when(hit, F.lit(correct)).otherwise(F.col(label)))


def fold_rules(rules: Sequence[tuple[str, str, str]]) -> list[tuple[str, str, str, int]]:
    """Fold rules applied in order into one ``(label, diagnosis, final, rule_no)`` per key.

    Later rules may rewrite the output of earlier ones; the fold follows each
    key through the whole list, so a single lookup equals the sequential
    passes. ``rule_no`` is the last rule that changed the key.
    """
    folded = []
    seen = set()
    for a, d, _ in rules:
        if (a, d) in seen:
            continue
        seen.add((a, d))
        label, last = a, None
        for i, (ra, rd, rn) in enumerate(rules, start=1):
            if label == ra and d == rd:
                label, last = rn, i
        if last is not None:
            folded.append((a, d, label, last))
    return folded


def rule_lookup(rules: Sequence[tuple[str, str, str]] = presets.LABEL_RULES,
                label: str = "lesion_type", diagnosis: str = "diagnosis") -> tuple[Column, Column]:
    """``(new_label, rule_no)`` expressions for ``rules`` as one CASE lookup.

    The rules are literals in the plan, so no join and no broadcast is
    needed and the lookup stays inside whole-stage code generation.
    """
    new_label = F.col(label)
    rule_no = F.lit(None).cast("int")
    for a, d, final, no in reversed(fold_rules(rules)):
        hit = (F.col(label) == F.lit(a)) & (F.col(diagnosis) == F.lit(d))
        new_label = F.when(hit, F.lit(final)).otherwise(new_label)
        rule_no = F.when(hit, F.lit(no)).otherwise(rule_no)
    return new_label, rule_no


def apply_label_rules(df: DataFrame, rules=presets.LABEL_RULES, with_rule_no: bool = True,
                      label: str = "lesion_type", diagnosis: str = "diagnosis") -> DataFrame:
    """Apply the correction rules in one pass; ``rule_no`` records the rule used."""
    new_label, rule_no = rule_lookup(rules, label, diagnosis)
    out = df.withColumn("rule_no", rule_no) if with_rule_no else df
    return out.withColumn(label, new_label)


def drop_unknown_labels(df: DataFrame, label: str = "lesion_type",
                        unknown: str = presets.UNKNOWN) -> DataFrame:
    """Remove rows whose label is exactly ``unknown``."""
    return df.where(~F.col(label).eqNullSafe(F.lit(unknown)))


def qualify_unknown_diagnosis(df: DataFrame, label: str = "lesion_type",
                              diagnosis: str = "diagnosis",
                              unknown: str = presets.UNKNOWN) -> DataFrame:
    """Diagnosis ``unknown`` becomes ``unknown <label>``."""
    qualified = F.concat(F.lit(unknown + " "), F.col(label))
    return df.withColumn(diagnosis, F.when(F.col(diagnosis) == F.lit(unknown), qualified)
                         .otherwise(F.col(diagnosis)))


def clean_labels(df: DataFrame, rules=presets.LABEL_RULES) -> DataFrame:
    """Correct labels, drop still-unknown ones, qualify unknown diagnoses."""
    return (df.transform(lambda d: apply_label_rules(d, rules, with_rule_no=False))
              .transform(drop_unknown_labels)
              .transform(qualify_unknown_diagnosis))


def build_catalog(scan: DataFrame, image_files: DataFrame, rules=presets.LABEL_RULES,
                  keep_path: bool = False) -> DataFrame:
    """The eleven-column catalog: raw catalog, cleaned, with size measures."""
    raw = match_image_files(scan, image_files, keep_path=keep_path)
    cleaned = with_size_measures(clean_labels(raw, rules))
    return cleaned.select(*CATALOG_COLUMNS, *(["img_path"] if keep_path else []))


def label_rule_audit(raw_catalog: DataFrame, rules=presets.LABEL_RULES) -> DataFrame:
    """How many raw catalog rows each rule changed, zero included."""
    spark = raw_catalog.sparkSession
    listed = spark.createDataFrame(
        [(i, a, d, n) for i, (a, d, n) in enumerate(rules, start=1)],
        "rule_no int, lesion_type string, diagnosis string, new_lesion_type string")
    changed = (apply_label_rules(raw_catalog, rules).where(F.col("rule_no").isNotNull())
               .groupBy("rule_no").agg(F.count("*").alias("changed")))
    out = listed.join(changed, "rule_no", "left")
    return out.select("rule_no", "lesion_type", "diagnosis", "new_lesion_type",
                      F.coalesce(F.col("changed"), F.lit(0)).cast("bigint").alias("changed"))

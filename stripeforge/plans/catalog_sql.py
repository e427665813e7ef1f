"""Reference SQL of the catalog jobs, in DuckDB's dialect.

Each statement states what a catalog job returns, over views named after
the landed tables. The tests run them in DuckDB and compare the results
with the Spark jobs; they are never part of a Spark plan.
"""

# Current version per description file and its parsed fields.
DESCRIPTION_SCAN_CTE = """
ranked_versions AS (
  SELECT dsc_file, modified_at, body,
         row_number() OVER (PARTITION BY dsc_file ORDER BY modified_at DESC, body DESC) AS rn
  FROM descriptions),
current_versions AS (SELECT dsc_file, modified_at, body FROM ranked_versions WHERE rn = 1),
checked_versions AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS ok
  FROM current_versions),
scanned AS (
  SELECT dsc_file, modified_at, ok AS parse_ok,
    CASE WHEN ok AND json_type(body::JSON, '$._id') = 'VARCHAR' THEN json_extract_string(body, '$._id') END AS image_id,
    CASE WHEN ok AND json_type(body::JSON, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS json_name,
    CASE WHEN ok AND json_type(body::JSON, '$.meta.acquisition.pixelsX') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(body, '$.meta.acquisition.pixelsX') AS BIGINT) END AS pixels_x,
    CASE WHEN ok AND json_type(body::JSON, '$.meta.acquisition.pixelsY') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(body, '$.meta.acquisition.pixelsY') AS BIGINT) END AS pixels_y,
    CASE WHEN ok AND json_type(body::JSON, '$.meta.clinical.benign_malignant') = 'VARCHAR'
         THEN json_extract_string(body, '$.meta.clinical.benign_malignant') END AS benign_malignant,
    CASE WHEN ok AND json_type(body::JSON, '$.meta.clinical.diagnosis') = 'VARCHAR'
         THEN json_extract_string(body, '$.meta.clinical.diagnosis') END AS diagnosis,
    CASE WHEN ok AND json_type(body::JSON, '$.meta.clinical.diagnosis_confirm_type') = 'VARCHAR'
         THEN json_extract_string(body, '$.meta.clinical.diagnosis_confirm_type') END AS diagnosis_confirm_type,
    body
  FROM checked_versions)"""

# Image files by name, stem and extension; the best accepted file per stem.
IMAGE_CHOICE_CTE = """
named_files AS (
  SELECT path, length, regexp_extract(path, '[^/]*$') AS file_name FROM image_files),
file_parts AS (
  SELECT path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '\\.[^.]*$') END AS ext,
         starts_with(file_name, '_') OR starts_with(file_name, '.') AS hidden, length
  FROM named_files),
listed_files AS (
  SELECT path, file_name,
         CASE WHEN ext IS NULL THEN file_name ELSE left(file_name, length(file_name) - length(ext)) END AS stem,
         ext, hidden, length
  FROM file_parts),
image_choices AS (
  SELECT stem, arg_min(ext, prio) AS img_ext, arg_min(path, prio) AS img_path FROM (
    SELECT stem, ext, path, CASE ext WHEN '.jpeg' THEN 0 WHEN '.jpg' THEN 1 WHEN '.png' THEN 2 END AS prio
    FROM listed_files) WHERE prio IS NOT NULL GROUP BY stem)"""

# The raw seven-column catalog and the cleaned eleven-column catalog.
CATALOG_CTE = """
usable AS (SELECT * FROM scanned WHERE parse_ok AND pixels_x IS NOT NULL AND pixels_y IS NOT NULL),
metadata AS (
  SELECT dsc_file, pixels_x AS width, pixels_y AS height, benign_malignant AS lesion_type,
         diagnosis, diagnosis_confirm_type FROM usable),
raw_catalog AS (
  SELECT m.dsc_file, c.img_ext, m.width, m.height,
         coalesce(m.lesion_type, 'unknown') AS lesion_type,
         coalesce(m.diagnosis, 'unknown') AS diagnosis,
         coalesce(m.diagnosis_confirm_type, 'unknown') AS diagnosis_confirm_type
  FROM metadata m JOIN image_choices c ON m.dsc_file = c.stem),
label_rules(rule_no, rule_label, rule_diagnosis, new_label) AS (VALUES
  (1, 'malignant', 'seborrheic keratosis', 'benign'),
  (2, 'benign', 'basal cell carcinoma', 'malignant'),
  (3, 'unknown', 'actinic keratosis', 'benign'),
  (4, 'unknown', 'basal cell carcinoma', 'malignant'),
  (5, 'unknown', 'dermatofibroma', 'benign'),
  (6, 'unknown', 'pigmented benign keratosis', 'benign'),
  (7, 'unknown', 'squamous cell carcinoma', 'malignant'),
  (8, 'unknown', 'vascular lesion', 'benign'),
  (9, 'indeterminate', 'nevus', 'benign'),
  (10, 'indeterminate/benign', 'nevus', 'benign'),
  (11, 'indeterminate', 'atypical melanocytic proliferation', 'benign'),
  (12, 'indeterminate/malignant', 'atypical melanocytic proliferation', 'benign')),
ruled AS (
  SELECT r.dsc_file, r.img_ext, r.width, r.height, coalesce(l.new_label, r.lesion_type) AS lesion_type,
         r.diagnosis, r.diagnosis_confirm_type, l.rule_no
  FROM raw_catalog r LEFT JOIN label_rules l
    ON r.lesion_type = l.rule_label AND r.diagnosis = l.rule_diagnosis),
kept AS (SELECT * FROM ruled WHERE lesion_type IS DISTINCT FROM 'unknown'),
cleaned AS (
  SELECT dsc_file, img_ext, width, height, lesion_type,
         CASE WHEN diagnosis = 'unknown' THEN 'unknown ' || lesion_type ELSE diagnosis END AS diagnosis,
         diagnosis_confirm_type FROM kept),
catalog AS (
  SELECT *, least(width, height) AS height_landscape, greatest(width, height) AS width_landscape,
         CASE WHEN least(width, height) >= 2000 THEN 'hi' ELSE 'lo' END AS resolution,
         CAST(floor(sqrt(CAST(width AS DOUBLE) * height)) AS BIGINT) AS sqrt_area
  FROM cleaned)"""

CATALOG_CTES = "WITH " + DESCRIPTION_SCAN_CTE + "," + IMAGE_CHOICE_CTE + "," + CATALOG_CTE + "\n"

SCANNED_DESCRIPTIONS_SQL = CATALOG_CTES + """
SELECT dsc_file, modified_at, parse_ok, image_id, json_name, pixels_x, pixels_y,
       benign_malignant, diagnosis, diagnosis_confirm_type FROM scanned"""

QUARANTINED_DESCRIPTIONS_SQL = CATALOG_CTES + """
SELECT s.dsc_file, s.modified_at,
       CASE WHEN NOT s.parse_ok THEN 'invalid_json' ELSE 'no_size' END AS reason,
       c.stem IS NOT NULL AS has_image
FROM scanned s LEFT JOIN image_choices c ON s.dsc_file = c.stem
WHERE NOT s.parse_ok OR s.pixels_x IS NULL OR s.pixels_y IS NULL"""

LISTED_IMAGE_FILES_SQL = CATALOG_CTES + """
SELECT path, file_name, stem, ext, hidden, length FROM listed_files"""

RAW_CATALOG_SQL = CATALOG_CTES + "SELECT * FROM raw_catalog"

UNMATCHED_DESCRIPTIONS_SQL = CATALOG_CTES + """
SELECT u.dsc_file, CAST(count(f.path) AS BIGINT) AS other_files,
       CASE WHEN count(f.path) > 0 THEN 'unsupported_only' ELSE 'no_file' END AS reason
FROM usable u LEFT JOIN listed_files f ON f.stem = u.dsc_file
WHERE u.dsc_file NOT IN (SELECT dsc_file FROM raw_catalog)
GROUP BY u.dsc_file"""

METADATA_SQL = CATALOG_CTES + "SELECT * FROM metadata"

FILLED_METADATA_SQL = CATALOG_CTES + """
SELECT dsc_file, width, height, coalesce(lesion_type, 'unknown') AS lesion_type,
       coalesce(diagnosis, 'unknown') AS diagnosis,
       coalesce(diagnosis_confirm_type, 'unknown') AS diagnosis_confirm_type FROM metadata"""

UPDATED_LABEL_SQL = CATALOG_CTES + """
SELECT dsc_file,
       CASE WHEN lesion_type = 'malignant' AND diagnosis = 'seborrheic keratosis' THEN 'benign'
            ELSE lesion_type END AS lesion_type,
       diagnosis FROM raw_catalog"""

RULED_CATALOG_SQL = CATALOG_CTES + "SELECT dsc_file, lesion_type, diagnosis, rule_no FROM ruled"

KEPT_LABELS_SQL = CATALOG_CTES + "SELECT dsc_file, lesion_type, diagnosis FROM kept"

QUALIFIED_DIAGNOSIS_SQL = CATALOG_CTES + "SELECT dsc_file, lesion_type, diagnosis FROM cleaned"

CLEANED_LABELS_SQL = CATALOG_CTES + """
SELECT dsc_file, lesion_type, diagnosis, diagnosis_confirm_type FROM cleaned"""

CATALOG_SQL = CATALOG_CTES + "SELECT * FROM catalog"

LANDSCAPE_DIMS_SQL = CATALOG_CTES + """
SELECT dsc_file, least(width, height) AS height_landscape, greatest(width, height) AS width_landscape
FROM raw_catalog"""

RESOLUTION_CLASS_SQL = CATALOG_CTES + """
SELECT dsc_file, CASE WHEN least(width, height) >= 2000 THEN 'hi' ELSE 'lo' END AS resolution
FROM raw_catalog"""

SQRT_AREA_SQL = CATALOG_CTES + """
SELECT dsc_file, CAST(floor(sqrt(CAST(width AS DOUBLE) * height)) AS BIGINT) AS sqrt_area
FROM raw_catalog"""

RULE_AUDIT_SQL = CATALOG_CTES + """
SELECT l.rule_no, l.rule_label AS lesion_type, l.rule_diagnosis AS diagnosis, l.new_label AS new_lesion_type,
       CAST(count(r.dsc_file) AS BIGINT) AS changed
FROM label_rules l LEFT JOIN ruled r ON r.rule_no = l.rule_no
GROUP BY ALL"""

GEOMETRY_PLAN_SQL = CATALOG_CTES + """,
turned AS (
  SELECT dsc_file, height > width AS turned,
         CASE WHEN height > width THEN height ELSE width END AS w,
         CASE WHEN height > width THEN width ELSE height END AS h FROM catalog),
stepped AS (
  SELECT *, CASE WHEN h < 2000 THEN 'pad' WHEN h > 2000 THEN 'shrink' ELSE 'none' END AS step FROM turned),
canvas AS (
  SELECT *,
    CASE step WHEN 'pad' THEN 2000 WHEN 'shrink' THEN CAST(floor(w / (h / 2000.0::DOUBLE)) AS BIGINT) ELSE w END AS canvas_width,
    CASE step WHEN 'none' THEN h ELSE 2000 END AS canvas_height FROM stepped)
SELECT dsc_file, turned, step, CAST(canvas_width AS BIGINT) AS canvas_width, CAST(canvas_height AS BIGINT) AS canvas_height,
  CASE WHEN step = 'pad' THEN CAST(floor((2000 - w) / 2.0) AS BIGINT) END AS offset_x,
  CASE WHEN step = 'pad' THEN CAST(floor((2000 - h) / 2.0) AS BIGINT) END AS offset_y,
  CAST(floor((canvas_width - 1000) / 2.0) AS BIGINT) AS crop_left,
  CAST(floor((canvas_height - 2000) / 2.0) AS BIGINT) AS crop_top,
  CAST(floor((canvas_width + 1000) / 2.0) AS BIGINT) AS crop_right,
  CAST(floor((canvas_height + 2000) / 2.0) AS BIGINT) AS crop_bottom
FROM canvas"""

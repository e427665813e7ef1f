"""Reference SQL of the profile jobs, in DuckDB's dialect.

Histograms are stated as a range join of the bin list against the values,
an independent formulation of the bin-index aggregation the jobs use.
"""

from stripeforge.plans.catalog_sql import CATALOG_CTES


def _counts(source: str, keys: str) -> str:
    cond = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return (CATALOG_CTES + f"SELECT {keys}, CAST(count(*) AS BIGINT) AS amount FROM {source} "
            f"WHERE {cond} GROUP BY {keys}")


def _histogram_body(column: str, bin_size: int = 500) -> str:
    return f"""
SELECT CAST(b.i * {bin_size} AS BIGINT) AS bin_lo,
       '(' || CAST(b.i * {bin_size} AS VARCHAR) || ', ' || CAST((b.i + 1) * {bin_size} AS VARCHAR) || ']' AS range,
       CAST(count(v.x) AS BIGINT) AS amount
FROM (SELECT unnest(range(CAST(floor(min({column}) / {bin_size}.0) AS BIGINT),
                          CAST(floor(max({column}) / {bin_size}.0) AS BIGINT) + 1)) AS i FROM catalog) b
LEFT JOIN (SELECT {column} AS x FROM catalog) v ON v.x > b.i * {bin_size} AND v.x <= (b.i + 1) * {bin_size}
GROUP BY b.i"""


COUNT_BY_RESOLUTION_EXT_SQL = _counts("catalog", "resolution, img_ext")
RAW_LABEL_COUNTS_SQL = _counts("raw_catalog", "lesion_type")
CLEAN_LABEL_COUNTS_SQL = _counts("catalog", "lesion_type")
DIAGNOSIS_COUNTS_SQL = _counts("catalog", "lesion_type, diagnosis")
CONFIRM_TYPE_COUNTS_SQL = _counts("catalog", "diagnosis_confirm_type")
AREA_HISTOGRAM_SQL = CATALOG_CTES + _histogram_body("sqrt_area")
HEIGHT_HISTOGRAM_SQL = CATALOG_CTES + _histogram_body("height_landscape")

COLUMN_RANGE_SQL = CATALOG_CTES + """
SELECT column_name, min_value, max_value,
       CAST(floor(min_value / 500.0) * 500 AS BIGINT) AS first_edge,
       CAST((floor(max_value / 500.0) + 1) * 500 AS BIGINT) AS last_edge
FROM (SELECT 'sqrt_area' AS column_name, min(sqrt_area) AS min_value, max(sqrt_area) AS max_value FROM catalog
      UNION ALL
      SELECT 'height_landscape', min(height_landscape), max(height_landscape) FROM catalog)"""

PROFILE_SQL = CATALOG_CTES + f"""
SELECT 'labels_raw' AS report, lesion_type AS key1, NULL::VARCHAR AS key2, CAST(count(*) AS BIGINT) AS amount
  FROM raw_catalog GROUP BY lesion_type
UNION ALL SELECT 'labels_clean', lesion_type, NULL, count(*) FROM catalog GROUP BY lesion_type
UNION ALL SELECT 'diagnoses', lesion_type, diagnosis, count(*) FROM catalog GROUP BY lesion_type, diagnosis
UNION ALL SELECT 'confirm_types', diagnosis_confirm_type, NULL, count(*) FROM catalog GROUP BY diagnosis_confirm_type
UNION ALL SELECT 'area', range, NULL, amount FROM ({_histogram_body("sqrt_area")})
UNION ALL SELECT 'height', range, NULL, amount FROM ({_histogram_body("height_landscape")})"""

"""Reference SQL of the feed jobs, in DuckDB's dialect, stated over whole tables."""

from stripeforge.plans.catalog_sql import CATALOG_CTES, DESCRIPTION_SCAN_CTE

UNIQUE_REQUESTS_CTE = """WITH unique_requests AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM fetch_log) WHERE rn = 1)
"""

STATUS_BY_HOUR_SQL = UNIQUE_REQUESTS_CTE + """
SELECT CAST(date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour, resource,
       CASE WHEN status IS NULL THEN 'none' ELSE CAST(status // 100 AS VARCHAR) || 'xx' END AS status_class,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT image_id) AS BIGINT) AS images
FROM unique_requests GROUP BY ALL"""

STUCK_FETCHES_SQL = UNIQUE_REQUESTS_CTE + """
SELECT image_id, resource, CAST(count(*) AS BIGINT) AS failures, min(requested_at) AS first_at,
       max(requested_at) AS last_at, max({'t': requested_at, 'r': request_id, 's': status}).s AS last_status
FROM unique_requests WHERE image_id IS NOT NULL GROUP BY image_id, resource
HAVING count(*) FILTER (WHERE status = 200) = 0 AND count(*) >= 6"""

DESCRIPTION_CHANGES_SQL = "WITH " + DESCRIPTION_SCAN_CTE.replace(
    "FROM descriptions),\ncurrent_versions", "FROM (SELECT DISTINCT * FROM descriptions)),\ncurrent_versions"
) + """,
versions AS (SELECT DISTINCT dsc_file, modified_at, body FROM descriptions),
parsed_versions AS (
  SELECT dsc_file, modified_at, body,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
          AND json_type(body::JSON, '$.meta.clinical.benign_malignant') = 'VARCHAR'
         THEN json_extract_string(body, '$.meta.clinical.benign_malignant') END AS label
  FROM versions),
history AS (
  SELECT dsc_file, CAST(count(*) AS BIGINT) AS versions, min(modified_at) AS first_at, max(modified_at) AS last_at,
         min({'t': modified_at, 'b': body, 'l': label}).l AS label_first
  FROM parsed_versions GROUP BY dsc_file HAVING count(*) > 1)
SELECT h.dsc_file, h.versions, h.first_at, h.last_at, h.label_first, s.benign_malignant AS label_last,
       h.label_first IS DISTINCT FROM s.benign_malignant AS label_changed
FROM history h JOIN scanned s ON h.dsc_file = s.dsc_file"""

UPSERTED_CATALOG_SQL = CATALOG_CTES + "SELECT * FROM catalog"

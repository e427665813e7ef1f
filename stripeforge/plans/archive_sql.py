"""Reference SQL of the archive jobs, in DuckDB's dialect.

Positions are plain window functions here and exact distinct counts stand
in for the sketches; the tests compare the Spark jobs with these.
"""

from stripeforge.plans.catalog_sql import DESCRIPTION_SCAN_CTE

SCAN_CTES = "WITH " + DESCRIPTION_SCAN_CTE + """,
records AS (SELECT DISTINCT image_id, name FROM archive_listing),
ranked AS (
  SELECT image_id, name, CAST(row_number() OVER (ORDER BY name COLLATE "C", image_id) - 1 AS BIGINT) AS position
  FROM records),
unique_requests AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM fetch_log) WHERE rn = 1),
latest_lists AS (
  SELECT image_id, masks FROM (
    SELECT image_id, masks, row_number() OVER (
      PARTITION BY image_id ORDER BY fetched_at DESC, len(masks) DESC,
      array_to_string(list_transform(masks, lambda m: m.seg_id), ',') DESC) AS rn
    FROM segmentations) WHERE rn = 1),
picks AS (
  SELECT image_id, CAST(coalesce(list_max(list_transform(range(len(masks)),
                        lambda i: CASE WHEN masks[i + 1].skill = 'expert' THEN i END)), 0) AS INTEGER) AS position,
         masks
  FROM latest_lists WHERE len(masks) > 0)
"""

SCANNED_LISTING_SQL = SCAN_CTES + """
SELECT image_id, min(name) AS name, min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at,
       CAST(count(*) AS BIGINT) AS captures
FROM archive_listing GROUP BY image_id"""

PAGE_LISTING_SQL = SCAN_CTES + "SELECT * FROM ranked"

RESUME_INGEST_SQL = SCAN_CTES + """
SELECT image_id, name,
       CAST(row_number() OVER (ORDER BY name COLLATE "C", image_id) - 1 AS BIGINT) AS position
FROM records WHERE name NOT IN (SELECT dsc_file FROM descriptions)"""

LABEL_FILTER_SQL = SCAN_CTES + """
SELECT dsc_file, image_id FROM scanned WHERE benign_malignant = 'malignant'"""

FIRST_K_MATCHING_SQL = SCAN_CTES + """
SELECT image_id, name, position FROM ranked
WHERE name IN (SELECT dsc_file FROM scanned WHERE benign_malignant = 'malignant')
ORDER BY position LIMIT 10"""

SELECTION_SUMMARY_SQL = SCAN_CTES + """
SELECT CAST(NULL AS BIGINT) AS requested, CAST(count(*) AS BIGINT) AS selected,
       CAST(count(*) FILTER (WHERE name IN (SELECT dsc_file FROM scanned WHERE parse_ok)) AS BIGINT) AS found
FROM ranked"""

RESOURCE_URLS_SQL = SCAN_CTES + """
SELECT DISTINCT image_id,
  'https://lesions.example.net/api/v1/image/' || image_id AS description_url,
  'https://lesions.example.net/api/v1/image/' || image_id || '/download?contentDisposition=inline' AS image_url,
  'https://lesions.example.net/api/v1/segmentation?limit=0&imageId=' || image_id AS segmentation_list_url
FROM archive_listing"""

FETCH_OUTCOMES_SQL = SCAN_CTES + """
SELECT resource, url, max(image_id) AS image_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS successes,
       count(*) FILTER (WHERE status = 200) > 0 AS ok,
       coalesce(bool_or(status = 200 AND attempt <= 6), false) AS ok_within_limit,
       min(requested_at) FILTER (WHERE status = 200) AS first_ok_at,
       max({'t': requested_at, 'r': request_id, 's': status}).s AS last_status
FROM unique_requests GROUP BY resource, url"""

FETCHED_IMAGES_PER_DAY_SQL = SCAN_CTES + """
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(DISTINCT image_id) AS BIGINT) AS images
FROM fetch_log WHERE resource = 'description' AND status = 200 GROUP BY 1"""

ASSET_NAME_SQL = SCAN_CTES + """,
skills AS (SELECT m.seg_id, max(m.skill) AS skill FROM (SELECT unnest(masks) AS m FROM segmentations) GROUP BY 1),
names AS (SELECT image_id, min(name) AS name FROM archive_listing GROUP BY 1),
ok AS (
  SELECT request_id, resource, image_id, content_type,
         CASE WHEN resource = 'mask' THEN regexp_extract(url, 'segmentation/([^/?]+)/mask', 1) END AS seg_id,
         lower(trim(split_part(split_part(content_type, '/', 2), ';', 1))) AS subtype
  FROM unique_requests WHERE status = 200 AND resource IN ('image', 'mask'))
SELECT ok.request_id, ok.resource,
       CASE WHEN ok.resource = 'image' THEN n.name || '.' || ok.subtype
            ELSE n.name || '_' || s.skill || '.' || ok.subtype END AS asset_name
FROM ok LEFT JOIN names n ON ok.image_id = n.image_id LEFT JOIN skills s ON ok.seg_id = s.seg_id"""

PICK_SEGMENTATION_SQL = SCAN_CTES + """
SELECT image_id, position, masks[position + 1].seg_id AS seg_id, masks[position + 1].skill AS skill FROM picks"""

MASK_SKILL_MIX_SQL = SCAN_CTES + """
SELECT m.skill AS skill, CAST(count(*) AS BIGINT) AS masks, CAST(count(DISTINCT image_id) AS BIGINT) AS images
FROM (SELECT image_id, unnest(masks) AS m FROM latest_lists) GROUP BY 1"""

SEGMENTATION_COVERAGE_SQL = SCAN_CTES + """
SELECT (SELECT CAST(count(DISTINCT image_id) AS BIGINT) FROM segmentations) AS images_listed,
       (SELECT CAST(count(*) AS BIGINT) FROM picks) AS masks_requested,
       (SELECT CAST(count(*) AS BIGINT) FROM picks WHERE image_id IN (
          SELECT image_id FROM fetch_log WHERE resource = 'mask' AND status = 200)) AS masks_obtained"""

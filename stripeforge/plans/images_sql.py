"""Reference SQL of the image, store and coverage jobs that DuckDB can state:
statuses, sizes, byte equality and names, never pixel transforms."""

from stripeforge.plans.split_sql import SPLIT_CTES

IMAGE_CTES = SPLIT_CTES + """,
catalog_rasters AS (
  SELECT c.dsc_file, c.width AS described_width, c.height AS described_height, c.lesion_type,
         r.height, r.width, r.n_channels, r.data,
         CASE WHEN r.origin IS NULL THEN 'missing' WHEN r.height <= 0 THEN 'undecodable' ELSE 'ok' END AS status
  FROM catalog c JOIN image_choices ic ON c.dsc_file = ic.stem
  LEFT JOIN image_rasters r ON r.origin = 'file:' || ic.img_path),
stripe_names AS (
  SELECT e.stripe_file FROM expanded e JOIN catalog_rasters cr ON e.dsc_file = cr.dsc_file
  WHERE cr.status = 'ok')
"""

VALIDATED_IMAGES_SQL = IMAGE_CTES + """
SELECT f.path, reason IS NULL AS valid, reason FROM (
  SELECT f.path,
    CASE WHEN f.length = 0 THEN 'empty'
         WHEN r.origin IS NULL THEN 'missing_raster'
         WHEN r.height <= 0 OR r.width <= 0 THEN 'undecodable'
         WHEN octet_length(r.data) <> CAST(r.height AS BIGINT) * r.width * r.n_channels THEN 'short_data'
    END AS reason
  FROM listed_files f LEFT JOIN image_rasters r ON r.origin = 'file:' || f.path
  WHERE NOT f.hidden AND (ends_with(f.file_name, '.jpeg') OR ends_with(f.file_name, '.jpg')
                          OR ends_with(f.file_name, '.png'))) f"""

ATTACHED_RASTERS_SQL = IMAGE_CTES + """
SELECT dsc_file, status,
       CASE WHEN status = 'ok' THEN height END AS height, CASE WHEN status = 'ok' THEN width END AS width,
       CASE WHEN status = 'ok' THEN n_channels END AS n_channels, CASE WHEN status = 'ok' THEN data END AS data
FROM catalog_rasters"""

SIZE_MISMATCH_SQL = IMAGE_CTES + """
SELECT dsc_file, described_width AS width, described_height AS height, width AS raster_width,
       height AS raster_height
FROM catalog_rasters
WHERE status = 'ok' AND sign(described_width - described_height) <> sign(width - height)"""

DUPLICATE_RASTERS_SQL = IMAGE_CTES + """
SELECT min(cr.dsc_file) AS first_dsc_file, list_sort(list(cr.dsc_file)) AS dsc_files,
       CAST(count(*) AS BIGINT) AS copies, list_sort(list(DISTINCT s.dataset)) AS datasets
FROM catalog_rasters cr LEFT JOIN split s ON cr.dsc_file = s.dsc_file
WHERE cr.status = 'ok'
GROUP BY cr.width, cr.height, cr.n_channels, cr.data HAVING count(*) >= 2"""

STRIPE_COVERAGE_SQL = IMAGE_CTES + """,
both_sets AS (
  SELECT coalesce(m.stripe_file, s.stripe_file) AS stripe_file, m.stripe_file IS NOT NULL AS in_manifest,
         s.stripe_file IS NOT NULL AS in_stripes
  FROM (SELECT DISTINCT stripe_file FROM manifests) m FULL JOIN stripe_names s ON m.stripe_file = s.stripe_file),
counted AS (
  SELECT CASE WHEN in_manifest AND in_stripes THEN 'both' WHEN in_manifest THEN 'manifest_only'
              ELSE 'stripes_only' END AS status, count(*) AS n
  FROM both_sets GROUP BY 1)
SELECT st.status, CAST(coalesce(c.n, 0) AS BIGINT) AS stripes
FROM (VALUES ('both'), ('manifest_only'), ('stripes_only')) st(status) LEFT JOIN counted c ON c.status = st.status"""

STORED_DESCRIPTIONS_SQL = IMAGE_CTES + """
SELECT dsc_file, CAST(octet_length(encode(body)) AS BIGINT) AS bytes,
       length(dsc_file) > 0 AND strpos(dsc_file, '/') = 0 AND NOT starts_with(dsc_file, '_')
       AND NOT starts_with(dsc_file, '.') AS written
FROM current_versions"""

STORED_STRIPES_SQL = IMAGE_CTES + """
SELECT stripe_file, 10 AS width, 20 AS height FROM stripe_names"""

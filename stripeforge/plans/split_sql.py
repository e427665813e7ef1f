"""Reference SQL of the split and manifest jobs, in DuckDB's dialect.

Built on the catalog statements of :mod:`stripeforge.plans.catalog_sql`.
Positions are plain window functions here; the Spark jobs compute the
same numbers without a single-task window.
"""

from stripeforge.plans.catalog_sql import CATALOG_CTES

SPLIT_CTE = """,
positioned AS (
  SELECT dsc_file, lesion_type, diagnosis, resolution,
         row_number() OVER (PARTITION BY diagnosis, resolution
                            ORDER BY md5('42:split:' || dsc_file), dsc_file) AS position,
         count(*) OVER (PARTITION BY diagnosis, resolution) AS stratum_size
  FROM catalog),
quoted AS (
  SELECT *, CASE WHEN stratum_size >= 3 THEN (3 * stratum_size + 19) // 20 ELSE 0 END AS q FROM positioned),
split AS (
  SELECT dsc_file, lesion_type, diagnosis, resolution,
         CASE WHEN position <= q THEN 'val' WHEN position <= 2 * q THEN 'test' ELSE 'train' END AS dataset
  FROM quoted),
angles(angle, benign_angle) AS (VALUES (0.0::DOUBLE, true), (22.5::DOUBLE, false), (45.0::DOUBLE, true),
  (67.5::DOUBLE, false), (90.0::DOUBLE, true), (112.5::DOUBLE, false), (135.0::DOUBLE, true)),
flips(flip) AS (VALUES ('f0'), ('f1'), ('f2'), ('f3')),
expanded AS (
  SELECT s.dsc_file, s.dataset, s.lesion_type, a.angle, f.flip,
         s.dsc_file || left(s.lesion_type, 1) || lpad(CAST(CAST(floor(a.angle * 10) AS BIGINT) AS VARCHAR), 4, '0')
           || f.flip || '.jpg' AS stripe_file
  FROM split s JOIN angles a ON s.lesion_type <> 'benign' OR a.benign_angle
               JOIN flips f ON s.lesion_type = 'malignant' OR f.flip = 'f0'
  WHERE s.lesion_type IS NOT NULL AND s.lesion_type <> ''),
manifests AS (
  SELECT dataset, stripe_file, CAST(CASE lesion_type WHEN 'benign' THEN 0 ELSE 1 END AS BIGINT) AS binary_lesion_type
  FROM expanded WHERE lesion_type IN ('benign', 'malignant')),
train_epochs AS (
  SELECT e.epoch, m.stripe_file, m.binary_lesion_type,
         row_number() OVER (PARTITION BY e.epoch
                            ORDER BY md5('42:epoch' || e.epoch || ':' || m.stripe_file), m.stripe_file) - 1 AS position,
         count(*) OVER (PARTITION BY e.epoch) AS n
  FROM manifests m JOIN (VALUES (0), (1)) AS e(epoch) ON true
  WHERE m.dataset = 'train')
"""

SPLIT_CTES = CATALOG_CTES + SPLIT_CTE

STRATUM_QUOTAS_SQL = SPLIT_CTES + """
SELECT diagnosis, resolution, n, val, val AS test, n - 2 * val AS train FROM (
  SELECT diagnosis, resolution, CAST(count(*) AS BIGINT) AS n,
         CAST(CASE WHEN count(*) >= 3 THEN (3 * count(*) + 19) // 20 ELSE 0 END AS BIGINT) AS val
  FROM catalog GROUP BY diagnosis, resolution)"""

STRATUM_POSITION_SQL = SPLIT_CTES + """
SELECT dsc_file, diagnosis, resolution, CAST(position AS BIGINT) AS position,
       CAST(stratum_size AS BIGINT) AS stratum_size FROM positioned"""

STRATIFIED_SPLIT_SQL = SPLIT_CTES + "SELECT * FROM split"

SPLIT_CLASS_COUNTS_SQL = SPLIT_CTES + """
SELECT dataset, lesion_type, CAST(count(*) AS BIGINT) AS images,
       CAST(count(*) * CASE lesion_type WHEN 'benign' THEN 4 ELSE 28 END AS BIGINT) AS stripes
FROM split WHERE lesion_type IN ('benign', 'malignant') GROUP BY dataset, lesion_type"""

SELECTED_SUBSET_SQL = SPLIT_CTES + """
SELECT dsc_file, lesion_type FROM split WHERE dataset = 'train' AND lesion_type IN ('benign', 'malignant')"""

ENCODED_LABEL_SQL = SPLIT_CTES + """
SELECT dsc_file AS stripe_file, CAST(CASE lesion_type WHEN 'benign' THEN 0 ELSE 1 END AS BIGINT) AS binary_lesion_type
FROM split WHERE dataset = 'train' AND lesion_type IN ('benign', 'malignant')"""

VARIANT_POLICY_SQL = SPLIT_CTES + """
SELECT l.lesion_type, a.angle, f.flip, left(l.lesion_type, 1) AS initial
FROM (SELECT DISTINCT lesion_type FROM catalog WHERE lesion_type <> '') l
  JOIN angles a ON l.lesion_type <> 'benign' OR a.benign_angle
  JOIN flips f ON l.lesion_type = 'malignant' OR f.flip = 'f0'"""

EXPANDED_VARIANTS_SQL = SPLIT_CTES + "SELECT * FROM expanded"

STRIPE_NAMES_SQL = SPLIT_CTES + "SELECT dsc_file, angle, flip, stripe_file FROM expanded"

MANIFESTS_SQL = SPLIT_CTES + "SELECT * FROM manifests"

SHUFFLED_MANIFEST_SQL = SPLIT_CTES + """
SELECT dataset, stripe_file,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY md5('42:manifest:' || stripe_file), stripe_file) - 1
            AS BIGINT) AS position
FROM manifests"""

EPOCH_ORDER_SQL = SPLIT_CTES + """
SELECT CAST(epoch AS INTEGER) AS epoch, stripe_file, CAST(position AS BIGINT) AS position FROM train_epochs"""

ASSIGNED_BATCHES_SQL = SPLIT_CTES + """
SELECT stripe_file, binary_lesion_type, CAST(position // 8 AS BIGINT) AS batch_id,
       CAST(position % 8 AS INTEGER) AS slot
FROM train_epochs WHERE epoch = 0 AND position // 8 < n // 8"""

BATCH_COUNT_SQL = SPLIT_CTES + """
SELECT dataset, CAST(count(*) AS BIGINT) AS stripes, CAST(count(*) // 8 AS BIGINT) AS batches,
       CAST(count(*) % 8 AS BIGINT) AS dropped
FROM manifests GROUP BY dataset"""

SPLIT_LEAKAGE_SQL = SPLIT_CTES + """
SELECT 'image' AS kind, dsc_file AS name, list_sort(list_distinct(list(dataset))) AS datasets
FROM split GROUP BY dsc_file HAVING count(DISTINCT dataset) > 1"""

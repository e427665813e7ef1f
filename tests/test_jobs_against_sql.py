"""Every job with reference SQL returns exactly what the SQL states, on regular
tables and on tables with nulls, repeated rows and repeated keys."""

import pytest

from compare import assert_same, duck
from stripeforge.plans import archive, archive_sql, batches, catalog, catalog_sql, feeds, feeds_sql
from stripeforge.plans import images, images_sql, profile, profile_sql, split, split_sql, stores

CASES = [
    (profile.count_by, profile_sql.COUNT_BY_RESOLUTION_EXT_SQL),
    (profile.label_counts_raw, profile_sql.RAW_LABEL_COUNTS_SQL),
    (profile.label_counts_clean, profile_sql.CLEAN_LABEL_COUNTS_SQL),
    (profile.diagnosis_counts, profile_sql.DIAGNOSIS_COUNTS_SQL),
    (profile.confirm_type_counts, profile_sql.CONFIRM_TYPE_COUNTS_SQL),
    (profile.area_histogram, profile_sql.AREA_HISTOGRAM_SQL),
    (profile.height_histogram, profile_sql.HEIGHT_HISTOGRAM_SQL),
    (profile.column_range, profile_sql.COLUMN_RANGE_SQL),
    (profile.profile_catalog, profile_sql.PROFILE_SQL),
    (catalog.scan_descriptions, catalog_sql.SCANNED_DESCRIPTIONS_SQL),
    (catalog.quarantine_descriptions, catalog_sql.QUARANTINED_DESCRIPTIONS_SQL),
    (catalog.scan_image_files, catalog_sql.LISTED_IMAGE_FILES_SQL),
    (catalog.match_image_files, catalog_sql.RAW_CATALOG_SQL),
    (catalog.unmatched_descriptions, catalog_sql.UNMATCHED_DESCRIPTIONS_SQL),
    (catalog.extract_metadata, catalog_sql.METADATA_SQL),
    (catalog.fill_unknown, catalog_sql.FILLED_METADATA_SQL),
    (catalog.update_label, catalog_sql.UPDATED_LABEL_SQL),
    (catalog.apply_label_rules, catalog_sql.RULED_CATALOG_SQL),
    (catalog.drop_unknown_labels, catalog_sql.KEPT_LABELS_SQL),
    (catalog.qualify_unknown_diagnosis, catalog_sql.QUALIFIED_DIAGNOSIS_SQL),
    (catalog.clean_labels, catalog_sql.CLEANED_LABELS_SQL),
    (catalog.build_catalog, catalog_sql.CATALOG_SQL),
    (catalog.export_catalog_csv, catalog_sql.CATALOG_SQL),
    (catalog.landscape_dims, catalog_sql.LANDSCAPE_DIMS_SQL),
    (catalog.resolution_class, catalog_sql.RESOLUTION_CLASS_SQL),
    (catalog.sqrt_area, catalog_sql.SQRT_AREA_SQL),
    (catalog.geometry_plan, catalog_sql.GEOMETRY_PLAN_SQL),
    (catalog.label_rule_audit, catalog_sql.RULE_AUDIT_SQL),
    (split.stratum_quotas, split_sql.STRATUM_QUOTAS_SQL),
    (split.stratum_position, split_sql.STRATUM_POSITION_SQL),
    (split.stratified_split, split_sql.STRATIFIED_SPLIT_SQL),
    (split.split_class_counts, split_sql.SPLIT_CLASS_COUNTS_SQL),
    (split.select_subset, split_sql.SELECTED_SUBSET_SQL),
    (split.encode_label, split_sql.ENCODED_LABEL_SQL),
    (split.variant_policy, split_sql.VARIANT_POLICY_SQL),
    (split.expand_variants, split_sql.EXPANDED_VARIANTS_SQL),
    (split.stripe_name, split_sql.STRIPE_NAMES_SQL),
    (split.build_manifests, split_sql.MANIFESTS_SQL),
    (split.shuffle_manifest, split_sql.SHUFFLED_MANIFEST_SQL),
    (split.epoch_order, split_sql.EPOCH_ORDER_SQL),
    (split.assign_batches, split_sql.ASSIGNED_BATCHES_SQL),
    (split.batch_count, split_sql.BATCH_COUNT_SQL),
    (split.split_leakage_check, split_sql.SPLIT_LEAKAGE_SQL),
    (archive.scan_listing, archive_sql.SCANNED_LISTING_SQL),
    (archive.page_listing, archive_sql.PAGE_LISTING_SQL),
    (archive.resume_ingest, archive_sql.RESUME_INGEST_SQL),
    (archive.filter_by_label, archive_sql.LABEL_FILTER_SQL),
    (archive.first_k_matching, archive_sql.FIRST_K_MATCHING_SQL),
    (archive.selection_summary, archive_sql.SELECTION_SUMMARY_SQL),
    (archive.resource_urls, archive_sql.RESOURCE_URLS_SQL),
    (archive.fetch_outcomes, archive_sql.FETCH_OUTCOMES_SQL),
    (archive.asset_name, archive_sql.ASSET_NAME_SQL),
    (archive.pick_segmentation, archive_sql.PICK_SEGMENTATION_SQL),
    (archive.mask_skill_mix, archive_sql.MASK_SKILL_MIX_SQL),
    (archive.segmentation_coverage, archive_sql.SEGMENTATION_COVERAGE_SQL),
    (feeds.fetch_status_by_hour, feeds_sql.STATUS_BY_HOUR_SQL),
    (feeds.stuck_fetches, feeds_sql.STUCK_FETCHES_SQL),
    (feeds.description_change_feed, feeds_sql.DESCRIPTION_CHANGES_SQL),
    (feeds.upsert_catalog, feeds_sql.UPSERTED_CATALOG_SQL),
    (images.validate_images, images_sql.VALIDATED_IMAGES_SQL),
    (images.attach_rasters, images_sql.ATTACHED_RASTERS_SQL),
    (images.size_mismatch, images_sql.SIZE_MISMATCH_SQL),
    (images.duplicate_rasters, images_sql.DUPLICATE_RASTERS_SQL),
    (batches.manifest_stripe_coverage, images_sql.STRIPE_COVERAGE_SQL),
    (stores.store_descriptions, images_sql.STORED_DESCRIPTIONS_SQL),
    (stores.store_stripes, images_sql.STORED_STRIPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_first_k_in_rounds_equals_first_k(spark, small_dir, scratch_dir):
    for size in (7, 50, 1000):
        got = archive.first_k_matching_rounds(spark, small_dir, round_size=size,
                                              out_dir=f"{scratch_dir}/r{size}")
        assert_same(got, duck(small_dir), archive_sql.FIRST_K_MATCHING_SQL)

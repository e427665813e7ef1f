"""Command-line options map to the job parameters."""

import pytest

from stripeforge.__main__ import STAGES, parse


def test_ingest_options():
    args = parse(["ingest", "--out", "/o", "--offset", "5", "--limit", "10", "--filter", "malignant",
                  "--skip-images", "--skill", "novice"])
    assert (args.offset, args.limit, args.filter, args.skip_images, args.skill) == (5, 10, "malignant", True,
                                                                                   "novice")
    assert not args.no_segmentation and args.listing is None


def test_table_stages_need_tables():
    assert set(STAGES) == {"catalog", "split", "augment", "batches", "ingest"}
    with pytest.raises(SystemExit):
        parse(["catalog", "--out", "/o"])

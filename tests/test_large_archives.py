"""Steps that must not slow down or fill up with the number of files."""

import os

import pytest
from stripeforge.sources.descriptions import read_description_files
from stripeforge.sources.named_files import write_named_files

ANSWERS = "url string, answers array<struct<status int, content_type string, payload binary>>"


def test_a_plan_over_description_files_does_not_list_them(spark, scratch_dir):
    bodies = [("one", '{"_id": "1"}'), ("two.json", '{\n"_id": "2"}'), ("empty", ""), ("with blank", "{} {}")]
    write_named_files(spark.createDataFrame(bodies, "name string, body string"), "name", "body", folder := f"{scratch_dir}/files")
    read = read_description_files(spark, folder)
    assert not read.inputFiles()
    assert sorted((r.dsc_file, r.parse_ok, r.image_id) for r in read.collect()) == [
        ("empty", False, None), ("one", True, "1"), ("two.json", True, "2"), ("with blank", False, None)]

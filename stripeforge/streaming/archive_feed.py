"""Follow a growing archive: its listing as a stream, and each new record's files fetched once.

:class:`ArchiveListing` is a streaming source over the archive's name-ordered listing pages. Its offsets are positions in
the listing, so a restart goes on behind the last record seen. Tasks fetch the pages; the driver only looks for the
listing's end, with a few requests. Archives that give new images names in the middle of the order should be read from the
start now and then (with a new checkpoint): :func:`follow_archive` skips the records it knows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from stripeforge import presets
from stripeforge.plans.ingest import ingest_new
from stripeforge.session import ship_package
from stripeforge.sources.archive_client import HttpTransport, MirrorTransport
from stripeforge.streaming.feeds import run_available


class ArchiveListing(DataSource):
    """``image_id, name`` of listed records. Options: ``base`` URL, ``page_size``, ``retries``, and ``mirror`` for an offline copy."""

    @classmethod
    def name(cls) -> str:
        return "archive_listing"

    def schema(self) -> str:
        return "image_id string, name string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingReader(self.options)


class _ListingReader(DataSourceStreamReader):
    def __init__(self, options):
        mirror = options.get("mirror")
        self.transport = MirrorTransport(mirror) if mirror else HttpTransport()
        self.base, self.size = options.get("base", presets.ARCHIVE_BASE), int(options.get("page_size", 100))
        self.retries, self.known = int(options.get("retries", presets.MAX_RETRIES)), 0

    def _page(self, number: int) -> list[tuple[str, str]]:
        url = self.base + presets.LISTING_PATH.format(limit=self.size, offset=number * self.size)
        for attempt in range(1, self.retries + 2):
            status, _, content, error = self.transport.get(url, attempt)
            if status == 200:
                return [(r["_id"], r["name"]) for r in json.loads(content)]
        raise RuntimeError(f"listing page {url} could not be fetched: {error or status}")

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        """The listing's end: steps forward that double until a page is not full, then halves of the last step."""
        full, step = self.known // self.size - 1, 1
        while len(self._page(full + step)) == self.size:
            full, step = full + step, step * 2
        short = full + step
        while short - full > 1:
            middle = (full + short) // 2
            full, short = (middle, short) if len(self._page(middle)) == self.size else (full, middle)
        self.known = short * self.size + len(self._page(short))
        return {"position": self.known}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        first, last = start["position"], end["position"]
        return [InputPartition((number, max(first - number * self.size, 0), min(last - number * self.size, self.size)))
                for number in range(first // self.size, -(-last // self.size))]

    def read(self, partition: InputPartition):
        number, first, last = partition.value
        yield from self._page(number)[first:last]


def listing_stream(spark: SparkSession, **options) -> DataFrame:
    """The archive's listing as a stream; see :class:`ArchiveListing` for the options."""
    ship_package(spark)
    spark.dataSource.register(ArchiveListing)
    return spark.readStream.format("archive_listing").options(**options).load()


def follow_archive(spark: SparkSession, listing: DataFrame, out_dir: str, transport, **how) -> DataFrame:
    """Fetch what belongs to every record of the stream ``listing`` (``image_id, name``) that is new, then stop.

    The next call with the same ``out_dir`` goes on where this one stopped; see :func:`stripeforge.plans.ingest.ingest_new` for what
    is written there. Returns all records followed so far.
    """
    run_available(listing.select("image_id", "name"),
                  lambda batch, _: ingest_new(spark, batch, out_dir, transport, **how), f"{out_dir}/checkpoint", output_mode="append")
    return spark.read.schema("image_id string, name string, description_bytes long, image_file string, mask_file string").parquet(
        f"{out_dir}/followed")

"""Command line: run the preparation stages as Spark jobs.

    python -m stripeforge catalog  --tables DIR --out DIR
    python -m stripeforge split    --tables DIR --out DIR [--csv]
    python -m stripeforge augment  --tables DIR --out DIR [--jpeg] [--stripe WIDTH HEIGHT]
    python -m stripeforge batches  --tables DIR --out DIR [--epochs N] [--stripes PATH]
    python -m stripeforge ingest   --listing DIR --out DIR [--offset N] [--limit N] [--filter LABEL]
                                   [--skip-images] [--no-segmentation] [--skill S] [--mirror DIR]

Each stage writes its tables under ``--out``; ``--master`` and ``--partitions``
set up a local session when no cluster session is configured.
"""

from __future__ import annotations

import argparse
import json
import sys

from stripeforge import presets


def _session(args):
    from stripeforge.session import build_session

    return build_session(args.master, f"stripeforge-{args.stage}", args.partitions,
                         extra={"spark.checkpoint.dir": args.out + "/_jobs"})


def _catalog(spark, args):
    from stripeforge.plans import catalog, profile

    stored = catalog.build_catalog(spark, args.tables, out_dir=args.out)
    profile.profile_catalog(spark, args.tables).write.parquet(f"{args.out}/profile")
    return {"catalog_rows": stored.count()}


def _split(spark, args):
    from stripeforge.plans import split

    written = split.build_manifests(spark, args.tables, out_dir=args.out, seed=args.seed,
                                    file_format="csv" if args.csv else "parquet")
    return {r["dataset"]: r["count"] for r in written.groupBy("dataset").count().collect()}


def _augment(spark, args):
    from stripeforge.plans import images

    stripes = images.augment_images(spark, args.tables, out_dir=args.out, stripe=tuple(args.stripe), jpeg=args.jpeg)
    return {"stripes": stripes.count()}


def _batches(spark, args):
    from stripeforge.plans import batches

    out = batches.build_batches(spark, args.tables, stripes_path=args.stripes, epochs=args.epochs,
                                seed=args.seed, out_dir=args.out)
    return {"batches": out.count()}


def _ingest(spark, args):
    from stripeforge.plans import ingest
    from stripeforge.sources.archive_client import HttpTransport, MirrorTransport
    from stripeforge.sources.tables import read_table

    transport = MirrorTransport(args.mirror) if args.mirror else HttpTransport()
    if args.listing:
        listing = read_table(spark, args.listing, "archive_listing")
    else:
        listing = ingest.fetch_listing(spark, args.out, transport, base=args.base)
    report = ingest.ingest_archive(spark, listing, args.out, transport, offset=args.offset, limit=args.limit,
                                   label=args.filter, skip_images=args.skip_images,
                                   segmentation=not args.no_segmentation, skill=args.skill, base=args.base,
                                   partitions=args.concurrency, delay=0.0 if args.mirror else presets.RETRY_DELAY_S)
    return report.collect()[0].asDict()


STAGES = {"catalog": _catalog, "split": _split, "augment": _augment, "batches": _batches, "ingest": _ingest}


def parse(argv):
    parser = argparse.ArgumentParser(prog="stripeforge", description=__doc__.splitlines()[0])
    parser.add_argument("stage", choices=sorted(STAGES))
    parser.add_argument("--tables", help="folder of landed tables")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--partitions", type=int, default=8)
    parser.add_argument("--seed", type=int, default=presets.SEED)
    parser.add_argument("--csv", action="store_true", help="split: write manifests as CSV")
    parser.add_argument("--jpeg", action="store_true", help="augment: also write JPEG stripe files")
    parser.add_argument("--stripe", type=int, nargs=2, default=presets.STORED_STRIPE_SIZE, metavar=("WIDTH", "HEIGHT"),
                        help="augment: stripe size in pixels, 1000 2000 for full-size images")
    parser.add_argument("--epochs", type=int, default=1)
    parser.add_argument("--stripes", help="batches: written stripes table")
    parser.add_argument("--listing", help="ingest: folder holding a captured archive_listing table")
    parser.add_argument("--offset", type=int, default=0)
    parser.add_argument("--limit", type=int, default=0, help="ingest: records to take, 0 for all")
    parser.add_argument("--filter", default=None, help="ingest: keep records with this raw label")
    parser.add_argument("--skip-images", action="store_true")
    parser.add_argument("--no-segmentation", action="store_true")
    parser.add_argument("--skill", default=presets.PREFERRED_SKILL)
    parser.add_argument("--base", default=presets.ARCHIVE_BASE)
    parser.add_argument("--mirror", help="ingest: answer from an offline mirror folder")
    parser.add_argument("--concurrency", type=int, default=presets.FETCH_CONCURRENCY)
    args = parser.parse_args(argv)
    if args.stage != "ingest" and not args.tables:
        parser.error("--tables is required for this stage")
    return args


def main(argv=None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = _session(args)
    try:
        print(json.dumps(STAGES[args.stage](spark, args), default=str))
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

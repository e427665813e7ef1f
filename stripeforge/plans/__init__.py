"""Jobs of ``(spark, tables_dir, ...)``: the catalog, profile, split, image, batch, store, archive, ingest, feed and classifier jobs, with DuckDB reference SQL beside them."""

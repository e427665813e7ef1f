"""Landed tables, file folders and the archive: reading, parsing, writing and fetching."""

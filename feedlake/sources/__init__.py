"""Readers and writers: input tables, raw zone, CSV snapshots, listings, warehouse, HTTP."""

"""Readers and writers: landed CSV, zone files, Avro snapshots, warehouse tables, JSON."""

"""Incremental jobs that follow arriving export shards and export-log rows as streams."""

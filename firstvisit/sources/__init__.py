"""Readers and writers: event shards, the export log, published documents and exports."""

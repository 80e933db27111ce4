"""End-to-end plans composed from the operators: the report, publishing, backfills and views."""

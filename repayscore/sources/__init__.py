"""Readers and writers: stored tables, delivered CSV lines, CSV, text, Avro and the report."""

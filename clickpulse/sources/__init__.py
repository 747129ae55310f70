"""Readers for the stored tables, the raw event log and ingest requests."""

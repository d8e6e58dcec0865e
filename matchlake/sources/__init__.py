"""Readers and writers: stored tables, the raw and processed zones, the catalog."""

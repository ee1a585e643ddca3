"""Readers and writers for archive dumps, collector batches and result tables."""

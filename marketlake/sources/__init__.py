"""Readers and writers: raw extracts, CSV ingestion, layer tables, exports."""

"""Incremental ingestion of late and repeated readings, in batches or as a stream."""

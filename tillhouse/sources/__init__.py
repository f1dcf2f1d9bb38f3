"""Data sources and sinks: schemas, readers, message formats and table storage."""

"""Table schemas, readers, text layouts and committed table storage."""

"""CSV ingestion, full refresh of all layers and load history queries."""

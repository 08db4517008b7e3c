"""Build, upsert into, validate and export the warehouse (gold layer)."""

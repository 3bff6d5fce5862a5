"""Storage layer: Parquet tables, the run log, the catalog, CSV exports and databases."""

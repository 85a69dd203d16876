"""Writers for Parquet tables."""

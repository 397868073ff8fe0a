"""Writers for CSV, Parquet and fixed-width text, plus an updatable Parquet table."""

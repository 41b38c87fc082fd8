"""Path-based readers and writers for Parquet, CSV, text lines and the landing directory."""

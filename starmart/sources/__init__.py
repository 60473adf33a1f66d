"""Reading and writing: declared schemas, Parquet and CSV inputs, scratch space and result tables."""

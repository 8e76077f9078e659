"""Reading and writing tables: typed Parquet reads, CSV and dump text, record literals, versioned stores."""

"""Input sources: Parquet extracts and CSV deliveries."""

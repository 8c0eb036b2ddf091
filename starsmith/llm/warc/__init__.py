"""WARC support: record encoding and parsing, a Spark data source, and crawled page archiving."""

"""Web archive (WARC, ISO 28500) support: record serialization, a Spark data source, and page archiving."""

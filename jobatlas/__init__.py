"""Job-market analytics on Spark: ingest postings, load them into a warehouse and build reports."""

__version__ = "0.1.0"

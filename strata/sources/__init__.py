"""Readers: raw tables with fixed schemas, order workbooks decoded on executors,
landed users API responses and JSON-lines order batches."""

"""Structured Streaming jobs: order dedup and KPIs, users payload ingestion and the
access audit, each resumable from its checkpoint."""

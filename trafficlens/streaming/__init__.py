"""Structured Streaming forms of the jobs: checkpointed ingest, live
dashboards and idempotent table maintenance."""

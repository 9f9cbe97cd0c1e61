"""Structured Streaming jobs: ingest, deduplicate, score, cap and notify.

Every job checkpoints its progress and writes each micro-batch idempotently
(keyed by the micro-batch or by the event-time batch), so a query restarted
from its checkpoint after a failure or a stop neither loses nor repeats rows.
"""

"""Structured Streaming jobs: alerting, archiving, ingest, windows and scoring.

Every job reads a file stream with a fixed schema, keeps its progress in a
checkpoint folder, and writes outputs that are safe to replay: per-batch
outputs go to a ``batch_id`` partition that a replay overwrites, and the
stateful aggregations use Spark's state store.
"""

"""Structured Streaming versions of the incremental jobs.

The feeds arrive as files in landing folders. Progress lives in each query's
checkpoint folder; state lives in month-partitioned Parquet tables that every
micro-batch upserts. Upserts merge by "latest report wins" (a maximum), which
is idempotent, so a micro-batch replayed after a stop changes nothing twice.
"""

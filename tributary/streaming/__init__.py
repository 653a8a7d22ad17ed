"""Structured Streaming jobs over arriving log and CSV files.

Sources are file streams with declared schemas (files are taken in arrival
order, a bounded number per micro-batch). Sinks are ``foreachBatch`` merges
or anti-join appends into Parquet tables; progress lives in the checkpoint
location, and every batch write is idempotent, so a restart neither loses
nor repeats rows.
"""

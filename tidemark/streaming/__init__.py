"""Structured Streaming jobs.

Every job writes through ``foreachBatch`` into Parquet folders in a way that
makes a replayed micro-batch harmless (deterministic ids with an anti join, or
a per-batch partition that is overwritten), and keeps its progress in a
checkpoint folder, so a stopped or failed query restarts where it left off
without loss or double counting.
"""

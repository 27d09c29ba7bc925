"""Incremental versions of reports whose inputs arrive as streams of files.

Each job reads new Parquet files of one table with Structured Streaming,
keeps what it must remember in the checkpointed state store, and stores its
result through :mod:`marketlens.sources.store` from ``foreachBatch``. The
version written for a micro-batch is numbered after the batch and computed
from the version before it, so a batch replayed after a failure counts once:
a stop and restart neither loses nor doubles a row.
"""

"""Shared intermediate facts and the batch jobs that write tables."""

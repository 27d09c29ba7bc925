"""Preparing text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames, and the
query that applies it to the tables of a folder.
"""

"""Marketplace reports, one function per report.

Every report takes ``(spark, tables, **parameters)`` where ``tables`` is a
folder holding the nine tables or an already loaded
:class:`~marketlens.sources.tables.Marketplace`, and returns a lazy DataFrame.
"""

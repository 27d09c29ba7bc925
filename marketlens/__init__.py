"""marketlens: marketplace analytics on Apache Spark.

The library answers business questions about an online marketplace (orders,
items, payments, reviews, buyers, sellers, products, categories and zip-code
coordinates). Every report is a lazy Spark DataFrame built from the DataFrame
API, so Catalyst prunes columns, pushes filters into the Parquet scans and
plans the joins and shuffles; nothing is collected on the driver.

Entry points:

* :mod:`marketlens.sources` - declared schemas, loading and atomic table writes.
* :mod:`marketlens.operators` - the reports, grouped by business area.
* :mod:`marketlens.plans` - shared intermediate facts and the batch jobs that
  write tables (loading, review cleaning, publishing all reports).
* :mod:`marketlens.streaming` - incremental versions of selected reports.
"""

__version__ = "0.1.0"

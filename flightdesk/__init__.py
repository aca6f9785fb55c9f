"""flightdesk: flight punctuality analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the scan and plans
partial aggregation before each shuffle.  Jobs in :mod:`flightdesk.jobs` bind the
operators to a folder of Parquet tables.
"""

__version__ = "0.1.0"

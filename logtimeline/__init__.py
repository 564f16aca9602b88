"""Compare web requests with application responses over time, on Spark.

Importing the package does not start Spark. Functions take and return DataFrames or Columns, and
results are independent of the session time zone.
"""

__version__ = "0.1.0"

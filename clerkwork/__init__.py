"""Back-office data jobs on Spark: addresses, orders, workbooks, dated files, quotes and date ranges."""

__version__ = "0.1.0"

"""Cleaning, profiling and validating the sheets of report workbooks."""

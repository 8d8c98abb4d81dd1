"""strata: a layered bank warehouse, table reshaping, calendars and data-quality
checks on Spark DataFrames."""

__version__ = "0.1.0"

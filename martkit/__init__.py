"""A marketplace data warehouse on Spark: from raw CSV files to tested marts and analyses."""

__version__ = "0.1.0"

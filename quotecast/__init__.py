"""Supplier quote price prediction on Spark, from raw input files to blended price lists."""

__version__ = "0.1.0"

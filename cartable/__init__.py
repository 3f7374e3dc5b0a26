"""Cartable: a bronze, silver and gold lakehouse for French school statistics, built on PySpark."""

__version__ = "0.1.0"

"""Item-based recommendations and link analysis on PySpark."""

__version__ = "0.1.0"

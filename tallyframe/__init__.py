"""Count objects in large image datasets and streams with PySpark."""

__version__ = "0.1.0"

"""Explainable logistic classifiers for large tables, built on PySpark."""

__version__ = "0.1.0"

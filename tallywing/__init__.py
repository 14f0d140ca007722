"""Tallywing: bird point-count surveys on Spark, from field workbooks to conservation reports."""

__version__ = "0.1.0"

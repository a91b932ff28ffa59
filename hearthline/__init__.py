"""Spark data pipelines that support a production home-price model."""

__version__ = "0.1.0"

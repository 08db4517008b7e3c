"""Spark pipelines that load real-estate listing CSVs into a warehouse and compute market measures."""

__version__ = "0.1.0"

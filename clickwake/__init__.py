"""Clickstream, member-presence and sensor analytics on Spark tables and streams."""

__version__ = "0.1.0"

"""Spark analytics for periodic snapshots of video popularity charts."""

__version__ = "0.2.0"

"""Guildhall: a Spark data warehouse for a handmade goods marketplace with three sites."""

__version__ = "0.1.0"

"""Tillhouse: Spark data warehouse jobs for an online shop operating in three countries."""

__version__ = "0.1.0"

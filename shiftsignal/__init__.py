"""Multi-tenant workforce analytics on badge punches, built on Spark."""

__version__ = "0.1.0"

"""Spark batch and streaming jobs that process card payments from export to dashboard."""

__version__ = "0.1.0"

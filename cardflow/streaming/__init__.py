"""Structured Streaming jobs over the payment topic and the landing folders."""

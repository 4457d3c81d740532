"""Batch jobs that move payments between pipeline stages and maintain stored tables."""

"""Parallel, rate-limited web service calls from Spark tasks."""

"""Structured Streaming jobs that incrementally update stored tables.

Late data is always accepted, so there are no watermarks. Results are independent of arrival order
and micro-batch boundaries.
"""

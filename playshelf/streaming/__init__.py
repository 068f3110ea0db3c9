"""Structured Streaming jobs.

Each module has a consumer, which processes the available data in any streaming DataFrame and stops, and a job that
feeds it a data folder's files, read in place in size-limited micro-batches. Results are independent of arrival order.
No stream sets a watermark, because plays can arrive weeks late and must all be counted.
"""

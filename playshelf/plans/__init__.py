"""Spark job definitions.

Each module contains DataFrame transformations and the jobs that apply them to a data directory.
A job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write
output also accept ``out_dir``; if it is omitted, they use a new shared directory.
"""

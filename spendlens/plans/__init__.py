"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
output also accept ``output_dir`` and write under ``output_dir/<job name>``; if it is omitted, they
use a new directory inside the session's checkpoint directory. Each module also exposes its job
logic as DataFrame transformations, for use with inputs from other sources.
"""

"""Structured Streaming versions of the counting jobs.

Each job reads a folder where input files arrive (parquet, one table per
file name pattern), keeps its running counts in Spark's state store and
writes every micro-batch's updated rows to a change-log result table (see
:mod:`linework.streaming.changelog`).  Progress lives in the checkpoint
folder, so a stopped job resumes where it left off without losing or
double-counting rows.
"""

"""linework: batch and streaming text-processing jobs on Spark DataFrames.

The library counts words, ranks request paths and link targets, finds the
friends that pairs of people have in common, filters primes and builds their
product table, and reads and writes tab-separated reports.  Every job is a
composition of Spark's built-in DataFrame expressions, so Catalyst prunes
columns, pushes filters into the parquet scan and plans partial aggregation.

Layout:

* ``linework.functions`` -- column expressions that parse one text line.
* ``linework.sources``   -- table, text-file and skip-pattern readers/writers.
* ``linework.operators`` -- DataFrame -> DataFrame operators.
* ``linework.plans``     -- complete jobs over a folder of input tables.
* ``linework.streaming`` -- Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"

"""Column expressions that parse and test one line of text.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM under whole-stage code generation; none is a Python UDF.
"""

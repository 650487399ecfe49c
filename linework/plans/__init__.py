"""Complete jobs over a folder of input tables.

Every public function taking ``(spark, folder)`` reads the tables it needs
from ``folder`` (see :mod:`linework.sources.tables`) and returns the result
as a DataFrame; the ``run_*`` functions take explicit input and output
paths and write the text outputs of the jobs.
"""

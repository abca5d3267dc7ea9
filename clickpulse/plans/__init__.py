"""Named jobs over a folder of input tables.

Every function here takes ``(spark, folder)``: the Spark session and the
folder holding the input tables as ``<folder>/<table>.parquet``. It returns a
DataFrame; jobs that write files or run streams do so first and return what
they wrote, read back.
"""

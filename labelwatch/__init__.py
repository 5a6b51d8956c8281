"""labelwatch: score requests with a classifier on Spark and monitor its predictions.

The library is a set of plain ``DataFrame -> DataFrame`` operators shared by batch
and streaming jobs, plus job functions (``labelwatch.plans``) that read a folder of
Parquet tables and return a result DataFrame.

Subpackages
-----------
functions   column expressions: message decoding, probability vectors, payload checks
sources     readers: file trees, the request topic, the label map, URL lists
sinks       writers: the request topic, the statistics store, the prediction log
operators   scoring (model shipping, partition and record inference), statistics, reports
streaming   Structured Streaming jobs: scoring stream, monitor stream, ingest
plans       one job function per named query, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"

"""Named queries over a data directory. Each is a function of ``(spark, data_dir)``.

The directory contains one ``NAME.parquet`` for each table in ``menumood.schemas.TABLE_SCHEMAS``
that the query reads. Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""

"""Standard runs: jobs with preset parameters, applied to a directory of input tables.

Every run is a function of ``(spark, data_dir)`` that returns a DataFrame. Runs that write tables
also accept ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

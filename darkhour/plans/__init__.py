"""Pipelines that connect operators to storage.

Each module has two kinds of functions. A job takes its input and output paths. A query
takes ``(spark, data_dir)``, looks up its inputs by name in that directory and returns one DataFrame; if it
runs a job, the job's tables are written to a new directory under spark.checkpoint.dir.
"""

"""Batch jobs, organized by business domain.

Each job has two layers. The transformation takes DataFrames and returns a DataFrame, so it works with
any source. The entry point, named after the job, takes `(spark, data_dir)`, reads the inputs with their
declared schemas and writes any output tables under `out_dir`.
"""

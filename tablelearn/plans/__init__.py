"""Prebuilt batch jobs for three workloads: ``claims``, ``signal`` and logged ``scores``.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write output also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

"""Batch jobs that write output, each with the signature ``(spark, data_dir, output_dir)``.

A job writes named subdirectories under ``output_dir`` and returns its main result. If ``output_dir`` is omitted, it
does a trial run that writes to a scratch directory kept for the lifetime of the Spark application.
"""

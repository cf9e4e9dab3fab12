"""Batch jobs, organized into one package per subject area.

Each module defines DataFrame transformations first, then the jobs that use them. A job takes
``(spark, data_dir)`` and returns its result. Jobs that publish tables also accept ``output_dir``,
which defaults to a new folder in the shared scratch space.
"""

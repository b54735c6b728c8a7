"""Runnable jobs. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

The directory contains ``exams``, ``socio``, ``calls``, ``invitees`` and ``uploads``, each as
``<name>.parquet``; a job reads only the tables it needs. Jobs that write data take an ``output``
directory, which defaults to a new subdirectory of the shared working directory.
"""

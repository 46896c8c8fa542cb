"""Runnable jobs: each takes a SparkSession and the folder of source tables.

Every job reads the named Parquet tables of that folder, runs one dataflow
of the library over all of their rows, and returns the result as a lazy
DataFrame. Jobs that persist tables write them to the job's own lakehouse
folder (see ``salesmart.session.job_lakehouse``). Where a result can be
stated in SQL, the module keeps that SQL beside the job as a reference the
tests compare against.
"""

"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write outputs or reports also take ``output_dir``; see ``gradeloom.reporting.JobRun``.
"""

"""Batch jobs, grouped by domain.

A job is a function that transforms DataFrames into a DataFrame. Its companion query, a function of
``(spark, data_dir)``, runs the job on a directory of source tables. Where the result can be expressed
in SQL, the tests validate the query against a reference ``.sql`` file.
"""

"""Predefined queries over a folder of raw input files, using the default settings.

Each query takes `(spark, folder)` and returns a DataFrame. Queries that write tables use a new
lakehouse in the session's shared folder; call the functions in `tapline.jobs` to choose the
output location.
"""

"""Runnable jobs: each takes a Spark session and the folder of extracts.

A job builds the study over ``<source_dir>/<table>.parquet`` and returns the
DataFrame of one derivation or report; jobs that write tables take an output
folder as well.
"""

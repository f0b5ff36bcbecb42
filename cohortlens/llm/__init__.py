"""Preparing text corpora for language-model training with Spark.

Each module holds one operator with its own general interface; ``queries``
applies each operator to a folder of corpus tables.
"""

"""Operators for preparing language-model training data on Spark.

Each module holds one operator over DataFrames of documents (or vectors);
``jobs`` applies them to a folder of tables.
"""

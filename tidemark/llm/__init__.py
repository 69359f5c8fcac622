"""Operators for preparing language-model training data from document tables.

Each module holds one operator with its own interface; ``queries`` has the
ready-made jobs over a folder of Parquet tables.
"""

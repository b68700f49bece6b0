"""Spark operators that turn a crawl of documents into training data.

Each module holds one operator with a general interface; `queries` applies
them to a folder of tables.
"""

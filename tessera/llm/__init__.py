"""Operators that turn a crawled document collection into training data.

Each module holds one operator with its own general interface and, at its end,
the job that applies it to the tables of a folder.
"""

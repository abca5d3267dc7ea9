"""Operators that turn crawled text into training data.

Each module holds one operator over a table of documents (or pages); `jobs`
runs them over a folder of tables. Nothing outside this package imports it.
"""

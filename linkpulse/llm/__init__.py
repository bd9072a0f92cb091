"""Operators that prepare documents for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame keyed by
the document id; none needs columns beyond the ones it is told to read, so
extra columns never clash.  ``queries`` applies them to a folder of tables.
"""

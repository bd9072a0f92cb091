"""DataFrame operators of the link and click engine.

Each operator takes DataFrames and returns a DataFrame, so jobs compose them
with ``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames and a query that applies it to
a folder of corpus tables.  All operators share these rules: rows whose text
is null count as empty texts, input columns other than the named ones are
never read, an empty table gives an empty result with the same columns, and a
repeated row gives a repeated result row unless the module says otherwise.
"""

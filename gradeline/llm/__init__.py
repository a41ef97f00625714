"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. They read the column
names they are given, ignore further columns, and need no driver-side copy of
the corpus. ``jobs`` applies each operator to a folder of tables.
"""

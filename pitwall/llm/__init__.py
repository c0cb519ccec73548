"""Preparing text collections for language-model training.

Each module holds one operator over a table of documents, pages or
conversations. Operators take a DataFrame and column names, never paths, and
return their own columns keyed by the row's id, so extra input columns of any
name cannot clash with theirs. The functions of ``(spark, root)`` beside them
apply an operator to the tables of a corpus folder.
"""

"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; ``jobs`` applies each to whole tables. Operators take
and return DataFrames, keep the document id with every result, and leave
columns they do not know alone.
"""

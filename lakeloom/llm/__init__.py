"""Text preparation for language-model training data, as Spark jobs over document tables.

Each module holds one operator (DataFrame in, DataFrame out) and the thin query that applies
it to the tables of a folder. Nothing outside this subpackage imports it.
"""

"""Jobs that turn a text corpus into training data: scoring, fingerprints, de-duplication, mixing, encoding.

Every module offers an operator on DataFrames with column names as
arguments, and a query of the form ``query(spark, data_dir)`` over the
``documents``, ``labels`` or ``embeddings`` table of a folder.
"""

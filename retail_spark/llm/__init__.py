"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames with its own interface;
:mod:`retail_spark.llm.queries` applies them to whole tables.  Nothing
outside this package imports it.
"""

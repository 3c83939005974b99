"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with the column names as parameters and returns
a DataFrame; ``jobs`` holds the thin functions of ``(spark, tables_dir)`` that
apply them to the stored tables.
"""

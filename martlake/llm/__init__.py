"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; :mod:`martlake.llm.queries`
applies them to a folder of corpus tables.
"""

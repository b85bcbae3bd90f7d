"""Preparation of text corpora for model training.

Each module is one operator over DataFrames; :mod:`citylake.llm.queries` applies them to the
tables of a folder. Operators keep every column of their input unless their docstring says so,
and replace columns that bear the names of their results.
"""

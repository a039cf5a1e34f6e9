"""Operators for preparing language-model training text.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the ``documents`` table of a tables folder.
"""

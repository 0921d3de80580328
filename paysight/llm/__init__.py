"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as functions over DataFrames. ``queries`` applies the operators to the
``documents``, ``benchmark`` and ``labels`` tables of a folder.
"""

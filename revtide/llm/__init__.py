"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` or ``pages`` DataFrame;
:mod:`revtide.llm.queries` applies them to the tables of a folder. Nothing
outside this package depends on it.
"""

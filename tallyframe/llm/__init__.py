"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents or vectors;
``jobs`` applies them to the tables of a data folder.
"""

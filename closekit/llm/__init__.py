"""Operators that turn raw documents and web pages into language-model training data.

Each module holds one operator with its own general interface and, at its end, the job that applies
it to the tables of a folder.  Nothing outside this package imports it.
"""

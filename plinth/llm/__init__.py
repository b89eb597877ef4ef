"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and works on whole texts; the
functions in the module's ``queries`` apply them to a folder of tables.
Nothing else in the library imports this subpackage.
"""

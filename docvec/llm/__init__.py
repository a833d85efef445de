"""Operators that turn a raw corpus into training data for language models.

Each operator module takes and returns DataFrames; `queries` applies them to a directory of tables.
The rest of the library does not depend on this subpackage.
"""

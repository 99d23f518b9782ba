"""Operators that prepare a text corpus for language-model training.

Each module holds one operator that takes and returns DataFrames, and a job that
applies it to the `documents` table of a folder.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface. ``jobs`` holds the thin named
queries of (spark, folder) that run them over whole tables. Nothing else in the library imports
this subpackage.
"""

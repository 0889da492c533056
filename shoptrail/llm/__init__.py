"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own DataFrame interface;
``shoptrail.llm.jobs`` applies them to a folder of tables.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``loopcount.llm.queries``
applies them to whole tables.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``rebuy.llm.jobs`` applies them to a folder of
source tables.
"""

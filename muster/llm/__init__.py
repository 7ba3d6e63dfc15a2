"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames; `muster.llm.queries` applies them to a folder of tables.
Nothing else in Muster imports this package.
"""

"""Preparing text for training language models: filtering, de-duplication, scoring, tokenizing and packing.

Every operator takes a table of documents as a DataFrame and the names of its id
and text columns, and returns a DataFrame. Columns the operator does not need are
left aside first, so extra columns may have any name.
"""

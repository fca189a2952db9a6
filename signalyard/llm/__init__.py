"""Preparation of text for language-model training: filtering, de-duplication,
token counting, mixing, packing and token files.

Every operator takes and returns DataFrames. ``signalyard.llm.jobs`` applies them to
a folder of Parquet tables.
"""

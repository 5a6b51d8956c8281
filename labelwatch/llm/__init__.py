"""Preparing text corpora for training: deduplication, filtering, decontamination, packing.

Each module holds one operator over a DataFrame of documents. ``jobs`` has one function per
operator that applies it to the ``documents`` table of a folder of Parquet tables.
"""

"""Preparing text corpora for training: filters, near duplicates, mixing, packing.

Nothing outside this subpackage imports it.  Every operator takes DataFrames and
plain parameters; ``queries`` holds the functions of (spark, folder of tables).
"""

"""Operators for preparing text and vector data for model training.

Every module holds one operator: a general function on DataFrames, and a thin
function of (spark, data_dir) that applies it to a whole table.
"""

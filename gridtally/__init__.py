"""gridtally: Spark jobs for shared word-puzzle results.

Raw social posts are decoded, their puzzle results extracted into typed
columns, and hourly counts, day-to-date totals, score distributions and the
most common grids computed, in batch or as streams.
"""

"""DataFrame-to-DataFrame steps: decoding and filtering posts, extracting
results, operating on the results table, hourly windows, summaries, reports
and parse-loss analysis."""

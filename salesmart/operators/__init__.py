"""DataFrame-to-DataFrame operators: cleansing, imputation, dedup, summaries, quality."""

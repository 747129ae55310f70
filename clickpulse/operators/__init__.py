"""DataFrame-to-DataFrame operators over events and stored metrics.

Each operator filters and projects before it deduplicates or shuffles, so the
parquet scan receives pushed-down filters and only the columns it needs.
"""

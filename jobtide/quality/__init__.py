"""Data quality audits of the feed, the stored tables and the classification rules."""

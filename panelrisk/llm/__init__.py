"""Operators for preparing text corpora: tokens, near copies, quality, personal data, pages, shards."""

"""Operators for preparing text corpora for language models, and the queries built on them."""

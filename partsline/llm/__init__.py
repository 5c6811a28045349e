"""Operators for preparing text corpora: duplicates, packing, tokens, languages, web archives."""

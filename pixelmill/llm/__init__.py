"""Preparation of text corpora for language-model training: tokens, near-duplicates, page text,
languages, quality, secrets and benchmark leaks. Each module holds one operator; ``jobs`` applies
them to the tables of a data folder. Nothing outside this package imports it."""

"""Operators that turn a text corpus into training data: filter, de-duplicate, tokenize, shard and write."""

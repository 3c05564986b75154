"""Preparation of training text for language models: filters, deduplication, tokens, search and archives."""

"""Preparation of training text: sharding, mixing, deduplication, search, formatting, tokens and filters."""

"""Preparation of language-model training data: formatting, deduplication, filtering, scoring and encoding."""

"""Operators for preparing language-model training data: filter, deduplicate, decontaminate, score and mix."""

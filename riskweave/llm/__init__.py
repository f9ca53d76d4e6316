"""Corpus operators for language-model training data: filtering, de-duplication, search, mixing and tokens."""

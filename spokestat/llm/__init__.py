"""Cleaning, scoring and formatting of text corpora for language-model training."""

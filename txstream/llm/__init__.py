"""Preparing text corpora for language-model training: cleaning, matching, scoring, mixing, archiving."""

"""Operators on text corpora: cleaning, deduplication, scoring, mixing and encoding of training documents."""

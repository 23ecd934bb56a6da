"""Operators that prepare text corpora for training language models: filtering, scoring, de-duplication, mixing, encoding."""

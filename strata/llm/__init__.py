"""Operators that prepare a document corpus and its embeddings for training language models."""

"""Operators that prepare text, pages and embeddings for language-model training."""

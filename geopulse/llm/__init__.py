"""Operators for building training corpora of language models: documents, web pages and embeddings."""

"""Structured Streaming jobs that incrementally update summaries, embeddings and search results."""

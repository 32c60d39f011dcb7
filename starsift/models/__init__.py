"""Sentiment and language model backends, and models trained on reviews."""

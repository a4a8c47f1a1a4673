"""Sentiment scorers and models trained on Spark."""

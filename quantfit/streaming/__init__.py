"""Structured Streaming jobs: continuous cleaning of export lines and running fit sums."""

"""Structured Streaming jobs: the consumer, its side outputs and stateful monitors."""

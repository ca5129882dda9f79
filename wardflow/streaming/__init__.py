"""Structured Streaming jobs: loads, change feeds, the incremental chain and stateful monitors."""

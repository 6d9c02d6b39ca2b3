"""Structured Streaming forms of the keyed jobs: stateful processors, runners and sink wiring."""

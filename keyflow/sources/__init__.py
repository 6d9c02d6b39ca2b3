"""Readers: tables, text files, line streams, topic-shaped messages and caller-defined sources."""

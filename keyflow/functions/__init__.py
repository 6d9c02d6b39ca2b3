"""Column expressions shared by the operators: splitting, trimming, parsing, rendering, JSON."""

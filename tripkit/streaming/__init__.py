"""Structured Streaming jobs over ride messages: decode, windows, keyed sinks."""

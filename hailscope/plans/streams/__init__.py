"""Tables updated incrementally by Structured Streaming."""

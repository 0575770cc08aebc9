"""The continuous dwell job on Structured Streaming."""

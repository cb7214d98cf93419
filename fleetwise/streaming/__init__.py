"""Structured Streaming jobs over the engine-sensor feed."""

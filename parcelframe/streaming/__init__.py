"""Structured Streaming jobs over the monthly release feed."""

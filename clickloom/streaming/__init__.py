"""Structured Streaming: the click-topic source and the streaming jobs."""

"""Structured Streaming jobs for live catalog and signal feeds. All jobs resume from their checkpoints on restart."""

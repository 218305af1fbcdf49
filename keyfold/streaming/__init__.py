"""Structured Streaming runners for keyed jobs: replay, snapshots, seeds, custom and subtractive state."""

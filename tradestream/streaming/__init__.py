"""Structured Streaming jobs: the trade and mean branches, frame intake and replays."""

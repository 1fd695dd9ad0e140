"""Structured Streaming jobs. Each processes the available data, checkpoints its progress and stops.

Versions of a return can arrive months late and must still be processed, so no job sets a watermark.
"""

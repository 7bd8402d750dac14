"""Structured Streaming jobs and their batch equivalents."""

"""Structured Streaming upkeep of first touches, registration counts and month edges."""

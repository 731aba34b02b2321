"""Structured Streaming jobs over file sources.

Progress is tracked per file rather than by event time, so these jobs keep the late-arriving rows
that an incremental load based on a high-water mark would skip.
"""

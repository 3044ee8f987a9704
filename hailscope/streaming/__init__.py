"""Structured Streaming jobs that incrementally update tables as files arrive.

Rides can arrive days late and must still be counted, so no job uses a watermark. Each stores its
checkpoint alongside its tables and can be stopped at any point without losing or duplicating rows.
"""

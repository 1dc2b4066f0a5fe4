"""Structured Streaming jobs.

Station corrections can arrive years late, so these jobs use no watermarks and never drop late data.
Results are independent of batch size, arrival order, duplicate delivery and restarts.
"""

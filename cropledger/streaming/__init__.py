"""Structured Streaming jobs that update tables as files arrive in staging.

No job uses a watermark, because rows that arrive months late must still be counted. Results do not
depend on arrival order, micro-batch boundaries or restarts.
"""

"""Structured Streaming jobs that update stored tables incrementally.

The jobs use no watermarks, so late data is never dropped and the final tables do not depend on
arrival order, micro-batch boundaries or restarts.
"""

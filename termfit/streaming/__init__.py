"""Structured Streaming jobs that incrementally update a stored result.

Late data is always included and restarts neither lose nor duplicate input, so results do not
depend on micro-batch boundaries. Online gradient descent is the exception, by design.
"""

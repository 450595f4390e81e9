"""Structured Streaming jobs.  Each keeps its own checkpoint and can be stopped and
restarted at any point: sinks are written per micro-batch in a way that a replayed
batch leaves unchanged."""

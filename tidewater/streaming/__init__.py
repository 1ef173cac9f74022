"""Structured Streaming forms of the jobs, with checkpoints so a restarted query resumes.

Each ``*_stream`` function turns a streaming DataFrame into the streaming
result; each ``start_*`` function wires it to a sink with a checkpoint
location and a processing-time trigger and returns the running query.
"""

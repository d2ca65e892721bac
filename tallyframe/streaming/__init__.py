"""Structured Streaming jobs.

Each job takes a streaming DataFrame, a sink and a checkpoint location, and returns the running query.
With ``drain`` it stops after processing all available data. On restart, it resumes from the checkpoint.
"""

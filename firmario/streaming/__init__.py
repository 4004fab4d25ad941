"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a folder for its checkpoint and output table. A job restarted
with the same folder resumes from its checkpoint, and replaying a micro-batch is idempotent.
"""

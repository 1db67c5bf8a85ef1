"""Structured Streaming versions of the log and refund jobs.

Progress lives in each query's checkpoint, so a stopped query resumes where
it left off.  Micro-batch outputs are written to folders named by batch id
and replaced when a batch is replayed, so a line is never lost or counted
twice.
"""

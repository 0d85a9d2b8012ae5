"""Streaming jobs that update tables incrementally as files land in the data folder.

Late rows are never dropped, so a watermark cannot bound a state store of raw rows. That history is
kept in tables instead, and writes are idempotent per micro-batch, which makes restarts safe.
A job's checkpoint and tables must stay together, in a folder under ``out`` named after the job.

By default a job processes the available files, stops and returns its table; a rerun with the same
``out`` resumes from the checkpoint. Given an ``interval``, it runs continuously.
"""

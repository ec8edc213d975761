"""Structured Streaming versions of the jobs.

A ``start_*`` function takes streaming DataFrames from any source and commits each micro-batch to
a store exactly once. A ``stream_*`` function replays stored tables through it, stops the stream
halfway, resumes it, and returns the final table. Late data is never dropped: rows in both logs
can arrive years late, and dropping a play would cause its view to be deleted.
"""

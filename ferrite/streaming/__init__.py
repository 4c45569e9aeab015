"""Structured Streaming jobs.

Each job reads arriving files with a declared schema, applies the same
operators as the batch jobs, writes through a checkpointed sink and
returns a :class:`~ferrite.streaming.runner.StreamRun`. Restarting a job with
the same checkpoint resumes after the last committed batch.
"""

from ferrite.streaming.runner import StreamRun, start_stream

__all__ = ["StreamRun", "start_stream"]

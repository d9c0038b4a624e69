"""Structured Streaming jobs.

Each job has a ``start_*`` function that returns a running ``StreamingQuery``
(file sources, checkpointed sinks) and a ``read_*`` function that reads the
job's output as a batch DataFrame.  ``available_now=True`` processes what has
landed and stops, which is how scheduled runs and tests drive the streams.
"""
from labelwise.streaming.corrections import read_corrections_stream, start_corrections_stream
from labelwise.streaming.feedback_join import read_feedback_pairs, start_feedback_join
from labelwise.streaming.rolling_health import read_rolling_health, start_rolling_health
from labelwise.streaming.score_log import read_score_log, start_score_log

__all__ = [
    "start_score_log", "read_score_log", "start_corrections_stream", "read_corrections_stream",
     "start_feedback_join", "read_feedback_pairs",
    "start_rolling_health", "read_rolling_health",
]

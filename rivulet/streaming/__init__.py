"""Restartable Structured Streaming jobs.

Every job keeps its offsets and state in a checkpoint folder and is started
with ``trigger(availableNow=True)``: it processes what has arrived and
stops, and the next start with the same checkpoint continues where the last
one stopped.  Most jobs accept records of any age and keep their results in
state tables.  Those that close event-time windows by a watermark (ticks, word
counts) are ended with ``close_input``, which adds a marker that moves the
watermark past every real window.
"""

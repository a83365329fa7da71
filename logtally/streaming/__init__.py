"""Incremental jobs: Structured Streaming over arriving lines and records.

Line jobs count every line once, however often the collector re-delivers it, and survive any
number of stops and restarts. They run through ``foreachBatch`` with an
:class:`~logtally.streaming.incremental.LineLedger`: each micro-batch's work is written under
its batch id, so a batch replayed after a restart rewrites the same files instead of adding
to them.
"""

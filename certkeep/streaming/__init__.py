"""Tables maintained incrementally with Structured Streaming.

Late data is always accepted, so there are no watermarks. State never expires and is kept in stored
tables rather than on executors. Each micro-batch recomputes only the affected keys and commits all
its tables atomically under its batch ID. Results are independent of arrival order, batch
boundaries and restarts.
"""

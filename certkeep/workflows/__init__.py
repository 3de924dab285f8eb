"""Workflows that modify tables: enrollments, exam results, expiry sweeps, warnings and reviews.

A workflow reads a table snapshot and returns ``Changes``, which a ``Store`` commits atomically.
Processing a batch of commands is equivalent to processing them sequentially in ``cmd_id`` order.
"""

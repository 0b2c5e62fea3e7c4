"""Structured Streaming versions of the jobs.

Each job reads its topics in arrival order, in a first step that applies the
per-message lateness rule and in a second one that runs Spark's stateful operators
(see ``processor``).  Every write is keyed by the batch id, so a batch that runs again
after a failure replaces its own output instead of adding to it.
"""

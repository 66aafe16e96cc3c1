"""Structured Streaming jobs: windowed counts and top-N over message
topics, lookups against a frozen or changing store, write-through state and
changelog sinks that keep a versioned keyed table.

Every stream keeps its progress and state in a checkpoint folder, so after a
restart it resumes where it stopped: file sinks commit each batch once, and
``foreachBatch`` sinks write per batch id, so a replayed batch overwrites its
own output instead of adding to it.
"""

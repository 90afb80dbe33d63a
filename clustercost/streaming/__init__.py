"""Incremental jobs on Structured Streaming.

Each run processes the files that have arrived since the previous run and then exits, so a job can
be scheduled as often as needed. It can be stopped at any point: the next run resumes from the
checkpoint without losing or duplicating rows.

Accounting records can arrive weeks late and billing must include them, so no job sets a watermark.
State is therefore never evicted. It holds only keys and aggregates, and is stored in RocksDB rather
than on the heap.
"""

"""Structured Streaming versions of the merge and rollup jobs.

Every stream reads its feed with a declared schema and applies each
micro-batch with ``foreachBatch``: the batch is merged into a versioned base
table (a deterministic winner-per-key merge, so replaying a batch after a
failure changes nothing), and derived tables are recomputed only for the
keys the batch touched.  The streaming checkpoint records which files were
consumed, so a restarted query resumes without losing or doubling rows.
"""

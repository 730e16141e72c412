"""Structured Streaming jobs that process feed files incrementally as they arrive.

Rows can arrive weeks late and must never be dropped, so no watermark could evict entries from a state
store. The output table therefore serves as the state, and each micro-batch appends a delta layer
proportional to its own size; see :class:`spendlens.sinks.incremental.MergeOnReadTable`.

Each job processes all available files, at most ``files_per_batch`` per feed in each micro-batch, and
returns its output table. Rerunning it with the same ``output_dir`` resumes from the checkpoint,
including after a failure. Settings that affect the stored result cannot change between runs.
"""

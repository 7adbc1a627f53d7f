"""Structured Streaming jobs: live reports over tables that keep growing.

Every job reads its source table as a file stream, keeps its progress in a
checkpoint folder (so a stopped job restarts without losing or repeating
rows), and processes whatever is available (``availableNow``). Late rows are
never dropped: none of these reports uses a watermark, so their state is kept
in full; on a cluster, use the RocksDB state store for large states.
"""

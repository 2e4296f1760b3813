"""Structured Streaming jobs that incrementally update stored tables.

Diary entries, marks and files can arrive weeks late and must still be fully counted, so their data is kept in stored
tables rather than in streaming state. Each micro-batch is aggregated and appended, and reads only the partitions it
affects, so neither executor memory nor per-batch work grows with history. The state store holds only pending timers,
such as deadlines, and evicts them once the watermark has passed.

Replaying a batch after a restart is idempotent: its rows are either deduplicated by key or committed atomically with
the batch id.
"""

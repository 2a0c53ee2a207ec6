"""Tables updated incrementally by Structured Streaming as files arrive.

Snapshots can arrive days late and must still be processed, so these jobs don't use watermarks.
Each class handles a stream's micro-batches and reads the resulting table. The handlers are
idempotent, which gives exactly-once semantics when a stream restarts from its checkpoint.
"""

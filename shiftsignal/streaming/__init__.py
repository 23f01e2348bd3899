"""Structured Streaming jobs that update tables as files arrive in a directory.

Punches can arrive weeks late and must not be dropped, so no stream uses a watermark. State lives in
Spark's state store, which ``session.SQL_DEFAULTS`` keeps on disk rather than on the heap.
"""

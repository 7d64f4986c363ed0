"""Structured Streaming jobs over arriving readings and logger lines.

Every job reads a file-source stream, keeps its progress in a checkpoint
folder, and writes its result table in ``foreachBatch`` in a way that a
replayed micro-batch (after a stop or a lost executor) leaves unchanged:
outputs are written per batch id with overwrite, or merged by key.
"""

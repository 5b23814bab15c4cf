"""Continuous ingestion and stateful updates as files land.

A file-arrival stream (Spark's ``binaryFile`` source with the content column
pruned, so no file is read twice) triggers micro-batches in arrival order;
the checkpoint of the stream records which files were offered.  Each batch
parses its files with the same header-aware CSV reader as the batch loads,
then applies its update through ``foreachBatch``.  State lives in versioned
tables committed together with the batch id, so a batch replayed after a
failure or restart is recognised and skipped: every file counts exactly once.
"""

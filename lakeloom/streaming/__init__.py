"""Structured Streaming jobs: continuous change upserts and live weekly invoice counts.

Both write through ``foreachBatch`` into versioned lake tables and keep their progress in
a checkpoint on shared storage, so a restarted query resumes where it stopped; each
batch's upsert is idempotent, so a batch replayed after a failure changes nothing.
"""

"""Structured Streaming jobs: files arrive, micro-batches load them.

Every job keeps its progress in a checkpoint folder, so a restart resumes
without losing or repeating input. Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` writes keyed by the batch id, which a replayed batch
overwrites with the same content.
"""

"""Structured Streaming versions of the pipeline's jobs.

Each job reads files as they arrive in a source folder, keeps its progress in
a checkpoint folder and writes to a sink that is safe to replay: Spark's file
sink commits each micro-batch exactly once, and ``foreachBatch`` sinks write
one folder per batch id, so a batch retried after a failure overwrites its
own output instead of adding it twice. ``run_to_end`` drives a query over
everything available and stops, which is how a scheduled job runs it; the same
query also runs continuously with a processing-time trigger.
"""

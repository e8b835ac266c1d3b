"""Structured Streaming jobs over landing files and bronze loads.

Sources are file streams read a bounded number of files or bytes per micro-batch;
sinks are Spark's exactly-once file sink (bronze, silver) or key-merged
snapshot tables written from ``foreachBatch`` (aggregates).  Every job keeps
its progress and state in a checkpoint folder, so a restart resumes where
the previous run stopped.
"""

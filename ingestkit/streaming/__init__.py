"""Structured Streaming jobs: every one checkpoints its progress in the shared folder.

A micro-batch written through ``foreachBatch`` goes to an ``epoch=<id>`` folder of
each table once, so one that is repeated after a failure leaves the tables unchanged.
Epoch ids restart with a new checkpoint, so each output root belongs to exactly one
checkpoint.
"""

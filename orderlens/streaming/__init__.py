"""Structured Streaming jobs over the arriving order export, order documents and access log.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into result tables committed whole (see
``orderlens.plans.tables``).  Appends are tagged with the micro-batch id, so a
batch replayed after a crash or restart is recognised and not written twice;
running aggregates are kept in Spark's state store and each batch replaces the
(small) result table atomically.
"""

"""Restartable Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder and writes through a sink
that tolerates a replayed micro-batch, so a stop and restart neither loses
nor duplicates output:

* insert-only results go to the file sink, whose commit log makes each
  batch's files visible exactly once;
* running aggregates run in ``update`` mode, and each batch's changed rows are
  written to their own ``_batch=<id>`` folder (overwritten if the batch is
  replayed); the current table is the newest row per key;
* search documents carry ids and the batch number as their version.

Finite inputs run with ``trigger(availableNow=True)``; aggregates without a
watermark emit every window, including the last, by the time input ends.
"""

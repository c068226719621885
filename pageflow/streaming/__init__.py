"""Incremental and streaming jobs built on Structured Streaming.

Sources are file streams (landing documents, raw rows or collected hits);
progress lives in a checkpoint folder, so a restart neither loses nor
repeats input. Stateful steps run in ``foreachBatch`` and write their stores
under a folder per batch id, which makes a replayed batch overwrite its own
earlier output instead of adding to it.
"""

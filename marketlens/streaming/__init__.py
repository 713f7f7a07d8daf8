"""Structured Streaming jobs over landing folders of Parquet files.

Every job writes through ``foreachBatch`` into folders named by micro-batch id
(``epoch=<n>``). A batch that is replayed after a failure overwrites its own folder, and the
checkpoint records which batches completed, so restarts neither lose nor repeat rows.
"""

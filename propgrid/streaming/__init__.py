"""Structured Streaming jobs over property deliveries.

Each micro-batch is reduced (current record per property, or counts per cell
and property) and written to its own ``batch_id=N`` folder of the target.  A
batch replayed after a failure overwrites its own folder, and the checkpoint
records which batches are committed, so a restart neither loses nor doubles
rows.  Readers merge the folders with the same associative reduction, so the
target never has to be rewritten whole for each batch (merge on read).
"""

"""Incremental versions of the jobs on Structured Streaming.

Each job reads a stream of arriving rows (parsed records or raw file lines),
keeps its progress in a checkpoint folder and writes each micro-batch's output
into its own ``batch_id=N`` folder of a sink table. A micro-batch that is run
again after a failure or restart overwrites its own folder, so no output is
lost or counted twice. A reader of the sink combines the folders into the
current result.
"""

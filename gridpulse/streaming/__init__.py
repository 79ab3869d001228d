"""Structured Streaming jobs over delivery files landing in a folder.

Each job reads a landing folder where every delivery is one Parquet file,
processes one file per micro-batch, and keeps its progress in a checkpoint
folder, so a stopped job restarted on the same checkpoint continues without
losing or repeating a delivery. Jobs run with ``availableNow`` triggers by
default (process what has landed, then stop) and return their output table.
"""

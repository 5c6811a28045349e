"""Incremental jobs on Structured Streaming.

Page tables and the URL list grow by appended files.  Each job here reads such
a table as a file stream, processes only new files per micro-batch, and keeps
its progress in a checkpoint folder, so a restart continues where the last
run stopped and a rerun over the same files adds nothing.  Runs use
``trigger(availableNow=True)``: process everything present, then stop, which
suits scheduled runs.
"""

"""Structured Streaming jobs over landing folders that receive new files.

Every job reads its folder as a file stream with an explicit schema, runs
with ``availableNow`` (process what has landed, then stop), and keeps its
progress in a checkpoint folder, so a stopped job restarted later resumes
where it left off.  Sinks are written per micro-batch into folders named by
batch id with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it.
"""

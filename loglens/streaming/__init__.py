"""Structured Streaming jobs over delivered log files.

The collector lands each delivered JSON-lines file as one Parquet *line batch*
(columns ``file_name, line_no, arrived_at, line``) in a landing folder, in
arrival order.  Every job reads that folder as a file stream, parses lines as
:mod:`loglens.sources.json_lines` does, and keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off without losing or
repeating a file.
"""

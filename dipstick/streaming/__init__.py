"""Structured Streaming jobs that process files arriving in the input table directories.

Every job accepts a trigger interval, ``every``. If omitted, the job processes all available files and
returns its stored result; otherwise it keeps running at that interval. Checkpoints are stored under
``out_dir``, so a job restarted with the same directory resumes where it left off.
"""

"""Streaming jobs. Each processes the files that have arrived since its last run and returns its persisted result.

Checkpoints are stored in `output_dir`, so a job resumes where it stopped when rerun with the same directory. Reports
can arrive months late and must not be dropped, so no job sets a watermark.
"""

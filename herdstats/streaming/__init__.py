"""Streaming and resumable batch jobs that incrementally update stored results as field data arrives.

When rerun with the same ``output_dir``, a job resumes where it stopped without double counting.
"""

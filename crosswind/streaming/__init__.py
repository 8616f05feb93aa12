"""Structured Streaming jobs for the live feeds.

Each ``start_*`` function stores its tables and checkpoint under ``out_dir`` and returns the running query.
Restarting with the same directory resumes from the checkpoint. By default, a query processes all available data
and stops; given a trigger interval such as '1 minute', it keeps running.
"""

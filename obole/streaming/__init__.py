"""Structured Streaming versions of the jobs, reading from landing folders.

No query uses a watermark, because snapshots must be processed however late they arrive. Each keeps
its checkpoint next to its output, so restarting it on the same folder resumes from that checkpoint.
"""

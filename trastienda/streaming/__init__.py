"""Structured Streaming counterparts of the batch jobs.

Records can arrive days late and none may be dropped, so no job sets a watermark or expires state. Each job stores its
checkpoint and tables in one folder, and resumes from there on restart.
"""

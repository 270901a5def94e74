"""Structured Streaming jobs.

Each `stream_*` job processes all available files, stops, and returns its result table. Rerunning with the same
`target` resumes from the checkpoint. If `every` is set, the job keeps running and triggers at that interval instead.
"""

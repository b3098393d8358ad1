"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame, the output tables and topics, and a `LaunchConfig`,
and returns a running `Job`. Restarting a job with the same `LaunchConfig` resumes it from its checkpoint.
"""

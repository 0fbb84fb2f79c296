"""Structured Streaming jobs.

None of the jobs uses a watermark: records can arrive weeks late or have incorrect timestamps, and
must still be processed. Results are therefore independent of arrival order, micro-batch boundaries
and restarts.
"""

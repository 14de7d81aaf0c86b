"""Streaming jobs that incrementally update a stored result as files, hits and listings arrive.

Late data is always accepted, so no job uses a watermark. Each produces the same final result regardless
of arrival order and batch size, and resumes after a restart without losing or duplicating input.
"""

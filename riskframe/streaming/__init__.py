"""Structured Streaming jobs that incrementally update features, scores and reports.

No job uses a watermark: features cover an applicant's full history, so late data is never dropped.
"""

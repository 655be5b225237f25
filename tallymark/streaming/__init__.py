"""Structured Streaming jobs that produce the same results as their batch counterparts.

None of them uses a watermark, so late data is never dropped. Progress and state are stored under
the job's output folder, so rerunning a job with the same folder resumes it.
"""

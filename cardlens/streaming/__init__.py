"""Structured Streaming jobs: staging, clean upserts and the live comparison report.

Loads arrive as files in a landing folder (one file per load).  Each job
keeps its progress in a checkpoint folder, so a restart resumes where it
stopped without applying a load twice.
"""

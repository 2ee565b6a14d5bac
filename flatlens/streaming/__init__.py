"""Structured Streaming jobs over landed record files and geocoder responses.

Each job reads new files as they land, keeps its progress (and any
operator state) in a checkpoint folder, and writes through a sink that
is safe to repeat, so a restart resumes where it stopped and a replayed
micro-batch changes nothing.
"""

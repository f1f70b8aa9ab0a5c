"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each job takes ``(spark, data, output, trigger)``. It processes all available input, stops, and
returns its stored table. When rerun with the same ``output``, it resumes where it left off.
"""

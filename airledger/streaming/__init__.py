"""Structured Streaming jobs over incoming files.

Each job checkpoints under its output directory and resumes from there without losing or duplicating
rows. By default it processes the available files and stops; set `Arrivals.every` to keep it
running.
"""

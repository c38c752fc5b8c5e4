"""Batch jobs: each reads its sources, applies operators and writes a dataset."""

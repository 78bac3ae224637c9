"""Readers for the inputs of the track jobs."""

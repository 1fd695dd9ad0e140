"""Readers for the feeds, the input folder and the lookup tables. None of them uses schema inference."""

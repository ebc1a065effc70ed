"""Structured Streaming versions of the jobs whose input arrives incrementally.

Each call processes all available files and returns the updated table. Calling it again with the
same ``output_dir`` resumes from the checkpoint without losing or duplicating rows.
"""

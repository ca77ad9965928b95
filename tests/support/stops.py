"""Simulate a job crash between writing the data and writing its completion marker."""

from unittest.mock import patch


class SimulatedCrashError(Exception):
    """Raised to simulate a job crash."""


def crash_before_marker(module, path_substring):
    """Return a patch that makes ``module`` raise instead of writing markers whose path contains ``path_substring``."""
    original_write_note = module.write_note

    def write_or_crash(spark, location, *args):
        if path_substring in location:
            raise SimulatedCrashError(location)
        original_write_note(spark, location, *args)

    return patch.object(module, "write_note", write_or_crash)

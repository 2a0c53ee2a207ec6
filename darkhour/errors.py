"""Exceptions raised by jobs."""


class InputError(Exception):
    """An input is missing, empty or malformed. The message describes the problem and how to fix it."""


class ConcurrentCompaction(Exception):
    """A concurrent compaction of the same store finished first. Its result is left intact."""

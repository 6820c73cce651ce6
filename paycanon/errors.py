"""Exceptions that abort a job. Invalid rows are quarantined instead of raising."""


class JobError(Exception):
    """A job cannot continue. The CLI logs the error and exits with status 1."""


class FeedError(JobError):
    """A squad's export is missing or has an invalid header."""


class MigrationError(JobError):
    """Legacy rows cannot be converted, so nothing was written."""


class IntegrityError(JobError):
    """A job's output failed an integrity check."""

"""Job exceptions that are reported to the user as a message instead of a stack trace."""


class JobError(RuntimeError):
    """A job cannot run with the given inputs or arguments."""


class MissingInputError(JobError):
    """A required table, file or saved model does not exist."""


class EmptyInputError(JobError):
    """The input exists but contains no data to process."""

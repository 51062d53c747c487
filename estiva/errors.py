"""Error formatting for jobs that record failures in a row and continue."""

from py4j.protocol import Py4JJavaError


def first_line(error: BaseException) -> str:
    """Return the first line of the error message, or the class name if the message is empty.

    A Py4J error only identifies the failed call, so its JVM root cause is used instead.
    """
    message = str(error)
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.toString()
    return message.strip().partition("\n")[0] or type(error).__name__

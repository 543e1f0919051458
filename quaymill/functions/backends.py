"""Helpers for calling a user-supplied model or service from Spark tasks."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LanguageModel = Callable[[str], str]
"""Completes a prompt. It runs on the executors, so it must be picklable and open its own connections."""


def call_backend(backend: Callable[..., str | None], *args: Column | str) -> Column:
    """Call ``backend(*args)`` for each row and return a struct with the response ``text`` or the raised ``error``.

    Failures are isolated per row. Spark does not duplicate the call within a plan, but a task retry or a second action
    repeats it, so materialize the result before reusing it.
    """
    response_type = pa.struct([("text", pa.string()), ("error", pa.string())])

    def try_call(values: tuple) -> dict:
        try:
            return {"text": pa.scalar(backend(*values), pa.string()).as_py()}
        except Exception as error:
            return {
                "error": (str(error) or type(error).__name__)
                .encode(errors="replace")
                .decode()
            }

    @F.arrow_udf("text string, error string")
    def call_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                try_call(values)
                for values in zip(*[column.to_pylist() for column in columns])
            ],
            response_type,
        )

    return call_udf.asNondeterministic()(*args)

"""Run checks eagerly, continue on failure, and report every outcome."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from tablewright.validation.checks import Check
from tablewright.validation.report import Outcome, Report

Step = tuple[Callable[[], DataFrame], Check]


def validate(df: DataFrame, checks: Sequence[Check]) -> Report:
    """Run ``checks`` on ``df``, batching them to minimise scans.

    A check that raises is reported as failed with its error and does not affect other checks.
    """
    outcomes: dict[Check, Outcome] = {}
    batches = defaultdict(list)
    for check in checks:
        try:
            check.analyse(df)
        except Exception as error:
            outcomes[check] = _error_outcome(check, error)
        else:
            batches[check.batch_key].append(check)
    for batch in batches.values():
        outcomes.update(zip(batch, _run_isolating_errors(df, batch)))
    return Report(tuple(outcomes[check] for check in checks))


def validate_in_turn(steps: Iterable[Step]) -> Report:
    """Run checks sequentially, each on the DataFrame loaded by its step.

    A load error fails only that step's check.
    """
    outcomes = []
    for load, check in steps:
        try:
            df = load()
        except Exception as error:
            outcomes.append(_error_outcome(check, error))
        else:
            outcomes += _run_isolating_errors(df, [check])
    return Report(tuple(outcomes))


def _run_isolating_errors(df: DataFrame, batch: Sequence[Check]) -> list[Outcome]:
    """Run a batch of checks, recursively bisecting it on error to isolate the checks that raise."""
    try:
        return type(batch[0]).run_batch(df, batch)
    except Exception as error:
        if len(batch) == 1:
            return [_error_outcome(batch[0], error)]
    middle = len(batch) // 2
    return _run_isolating_errors(df, batch[:middle]) + _run_isolating_errors(
        df, batch[middle:]
    )


def _error_outcome(check: Check, error: Exception) -> Outcome:
    """Build a failed outcome from the line of ``error`` that states the cause."""
    lines = str(error).strip().splitlines() or [""]
    reason = lines[-1] if isinstance(error, PythonException) else lines[0]
    return Outcome(
        check.name, passed=False, error=f"{type(error).__name__}: {reason}".rstrip(": ")
    )

"""Results of a validation run."""

from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class Outcome:
    """The result of one check. ``error`` is set only if the check could not run."""

    name: str
    passed: bool
    observed: Any = None
    expected: Any = None
    detail: Any = None
    error: str | None = None

    def __str__(self) -> str:
        if self.error is not None:
            return f"ERROR {self.name}: {self.error}"
        return f"{'PASS ' if self.passed else 'FAIL '} {self.name}: observed {self.observed}"


@dataclass(frozen=True)
class Report:
    """The outcomes of a validation run, in the same order as the input checks."""

    outcomes: tuple[Outcome, ...]

    @property
    def total(self) -> int:
        return len(self.outcomes)

    @property
    def passed(self) -> int:
        return sum(outcome.passed for outcome in self.outcomes)

    @property
    def failed(self) -> int:
        return self.total - self.passed

    @property
    def all_passed(self) -> bool:
        return self.failed == 0

    @property
    def exit_code(self) -> int:
        """Process exit code for schedulers: 0 if all checks passed, otherwise 1."""
        return 0 if self.all_passed else 1

    @property
    def summary(self) -> str:
        """One-line summary of the check counts."""
        return (
            f"total={self.total} passed={self.passed} failed={self.failed} "
            f"all_passed={str(self.all_passed).lower()}"
        )

    def require(self) -> None:
        """Raise ``ValidationFailed`` unless every check passed."""
        if not self.all_passed:
            raise ValidationFailed(self)

    def require_no_errors(self) -> None:
        """Raise ``ValidationFailed`` if any check could not run; ordinary failures are allowed."""
        if any(outcome.error is not None for outcome in self.outcomes):
            raise ValidationFailed(self)

    def __str__(self) -> str:
        return "\n".join([*map(str, self.outcomes), self.summary])


class ValidationFailed(Exception):
    """Raised when data fails validation. ``report`` contains all outcomes."""

    def __init__(self, report: Report):
        failures = "\n".join(
            str(outcome) for outcome in report.outcomes if not outcome.passed
        )
        super().__init__(
            f"{report.failed} of {report.total} checks failed:\n{failures}"
        )
        self.report = report

"""Data quality checks on a table's row and column counts."""

import logging
from dataclasses import dataclass

log = logging.getLogger(__name__)

# Status messages shown in reports. Alerts match on these strings.
VALID_INPUT = "Valid Input"
CORRUPTED_INPUT = "Corrupted input"
VALID_COLUMNS = "Valid number of columns"
TOO_MANY_COLUMNS = "Exceeded number of valid columns"
TOO_FEW_COLUMNS = "Less than number of valid columns"


class DataQualityError(RuntimeError):
    """Raised when a data quality check fails in strict mode."""


@dataclass(frozen=True)
class Check:
    """The result of a data quality check."""

    passed: bool
    status: str
    detail: str

    def report(self, dataset_name: str, strict: bool = False) -> None:
        """Log the result. A failure logs a warning, or raises `DataQualityError` if `strict` is set."""
        message = f"{dataset_name}: {self.status} ({self.detail})"
        if strict and not self.passed:
            raise DataQualityError(message)
        log.log(logging.INFO if self.passed else logging.WARNING, message)


def check_row_count(row_count: int) -> Check:
    """Check that there is at least one row."""
    return Check(
        row_count > 0,
        VALID_INPUT if row_count else CORRUPTED_INPUT,
        f"{row_count} rows",
    )


def check_column_count(actual: int, expected: int) -> Check:
    """Check that the column count equals the expected count."""
    failure_status = TOO_MANY_COLUMNS if actual > expected else TOO_FEW_COLUMNS
    passed = actual == expected
    return Check(
        passed,
        VALID_COLUMNS if passed else failure_status,
        f"{actual} columns, {expected} expected",
    )

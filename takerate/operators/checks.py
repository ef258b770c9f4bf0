"""Data quality checks.

To add a check type, subclass ``RowCheck`` or ``TableCheck`` and give it a ``kind``. The load metadata
can then reference it like the built-in checks::

    class Positive(RowCheck, kind="positive"):
        def is_bad(self, value):
            return value.try_cast("double") <= 0
"""

import logging
import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.functions.money import zero_if_null
from takerate.functions.text import null_if_empty

log = logging.getLogger(__name__)

_CHECK_REGISTRY: dict[str, type["Check"]] = {}


class Check(ABC):
    """A validation rule on one or more columns."""

    kind: ClassVar[str]

    def __init_subclass__(cls, kind: str | None = None) -> None:
        if kind is not None:
            cls.kind = kind
            _CHECK_REGISTRY[kind] = cls

    def __init__(self, *columns: str) -> None:
        self.columns = columns


class RowCheck(Check):
    """A rule evaluated on each value independently. All row checks on a table share one scan."""

    @abstractmethod
    def is_bad(self, value: Column) -> Column:
        """Return a boolean column that is true where the value violates the rule."""


class ViolationCount(NamedTuple):
    """The number of rows that violate a rule, and the total row count."""

    n_bad: int
    n_rows: int


class TableCheck(Check):
    """A rule that compares rows with each other."""

    @abstractmethod
    def count_bad(self, rows: DataFrame) -> int | ViolationCount:
        """Count the rows that violate the rule. Returning a ``ViolationCount`` avoids a separate row-count scan."""


class NotNull(RowCheck, kind="null"):
    """Check that no value is null, empty or the string ``NaN``."""

    def is_bad(self, value: Column) -> Column:
        text = value.cast("string")
        return text.isNull() | (text == "") | (F.lower(F.trim(text)) == "nan")


class Unique(TableCheck, kind="unique"):
    """Check that the columns form a unique key. Nulls and empty strings are treated as equal."""

    def count_bad(self, rows: DataFrame) -> ViolationCount:
        keys = [null_if_empty(F.col(name).cast("string")) for name in self.columns]
        key_counts = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))
        duplicate_count = F.when(F.col("n_rows") > 1, F.col("n_rows"))
        return ViolationCount(
            *key_counts.agg(
                zero_if_null(F.sum(duplicate_count)), zero_if_null(F.sum("n_rows"))
            ).first()
        )


class CheckResult(NamedTuple):
    """The outcome of one check."""

    table_name: str
    column_name: str
    check_name: str
    n_rows: int
    bad_rows: int
    passed: bool

    def __str__(self) -> str:
        status = (
            "passed"
            if self.passed
            else f"failed for {self.bad_rows} of {self.n_rows} rows"
        )
        return f"check '{self.check_name}' on {self.table_name}.{self.column_name} {status}"


class ValidationError(Exception):
    """Raised when rows fail a check. ``results`` holds the results of all checks, including those that passed."""

    def __init__(self, results: Sequence[CheckResult]) -> None:
        super().__init__(
            "; ".join(str(result) for result in results if not result.passed)
        )
        self.results = list(results)


def create_check(kind: str, *columns: str) -> Check:
    """Create the check registered as ``kind`` for the given columns."""
    if kind not in _CHECK_REGISTRY:
        raise ValueError(
            f"unknown check {kind!r}; known are {', '.join(sorted(_CHECK_REGISTRY))}"
        )
    return _CHECK_REGISTRY[kind](*columns)


def _evaluate_checks(
    table_name: str, rows: DataFrame, checks: Sequence[Check]
) -> list[CheckResult]:
    n_rows, n_violations = None, {}
    for check in checks:
        if isinstance(check, TableCheck):
            result = check.count_bad(rows)
            n_violations[check], n_rows = (
                result if isinstance(result, ViolationCount) else (result, n_rows)
            )
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    if row_checks or n_rows is None:
        violation_exprs = (
            reduce(operator.or_, (check.is_bad(F.col(name)) for name in check.columns))
            for check in row_checks
        )
        n_rows, *counts = rows.agg(
            F.count("*"), *map(F.count_if, violation_exprs)
        ).first()
        n_violations |= dict(zip(row_checks, counts))
    return [
        CheckResult(
            table_name,
            ",".join(check.columns),
            check.kind,
            n_rows,
            n_violations[check],
            n_violations[check] == 0,
        )
        for check in checks
    ]


def validate(
    table_name: str, rows: DataFrame, checks: Sequence[Check], fatal: bool = True
) -> list[CheckResult]:
    """Run and log all checks, then raise ``ValidationError`` if any failed and ``fatal`` is set."""
    results = _evaluate_checks(table_name, rows, checks) if checks else []
    for result in results:
        log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    if fatal and not all(result.passed for result in results):
        raise ValidationError(results)
    return results

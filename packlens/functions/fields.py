"""Splitting, field count validation and field selection for delimited lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.parsing import split_fields


@dataclass(frozen=True)
class FieldSelection:
    """Fields to select from delimited lines with at least ``min_fields`` fields.

    ``keep`` is None for all fields, an integer N for the first N, or a sequence of zero-based
    positions in any order, with repeats allowed. ``separator`` is a literal string of any length;
    quoting is not supported. An empty separator treats the whole line as one field.
    """

    separator: str = ","
    min_fields: int = 1
    keep: int | Sequence[int] | None = None

    def __post_init__(self) -> None:
        if self.keep is not None and min(self.positions, default=-1) < 0:
            raise ValueError(
                f"cannot keep the fields {self.keep!r}; positions count from 0"
            )

    @property
    def positions(self) -> Sequence[int]:
        """Positions of the selected fields; empty if all fields are selected."""
        return range(self.keep) if isinstance(self.keep, int) else self.keep or ()

    @property
    def needed(self) -> int:
        """Number of fields required to satisfy ``min_fields`` and cover every selected position."""
        return max(self.min_fields, 1 + max(self.positions, default=0))

    def count(self, line: Column) -> Column:
        """Count a line's fields, including empty ones, without splitting it. Null counts as 0."""
        if not self.separator:
            return line.isNotNull().cast("int")
        separator_bytes = F.octet_length(line) - F.octet_length(
            F.replace(line, F.lit(self.separator))
        )
        return F.zeroifnull(
            (separator_bytes / len(self.separator.encode())).cast("int") + 1
        )

    def split(self, line: Column) -> Column:
        """Split a line. If ``keep`` is set, text after the required fields is left unsplit."""
        return split_fields(
            line, self.separator, None if self.keep is None else self.needed
        )

    def kept(self, fields: Column) -> Column:
        """Select the configured fields from the output of ``split``, with null for missing ones."""
        selected_fields = [F.get(fields, position) for position in self.positions]
        return F.array(*selected_fields) if selected_fields else fields

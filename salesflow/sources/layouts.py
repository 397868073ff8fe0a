"""Declarative fixed-width layouts. Positions are 1-based and count Unicode characters."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    length,
    lit,
    lpad,
    nullif,
    rpad,
    rtrim,
    substr,
    when,
    year,
)

from salesflow.functions.parsing import (
    DATE_PARTS,
    parse_amount,
    parse_date,
    parse_integer,
)

# Maximum number of digits guaranteed to fit in a 32-bit integer.
INT_DIGITS = 9


@dataclass(frozen=True)
class Field(ABC):
    """A named character range in a fixed-width record."""

    name: str
    start: int
    width: int

    def __post_init__(self):
        if self.start < 1 or self.width < 1:
            raise ValueError(f"field {self.name}: start and width must be at least 1")

    @property
    def end(self) -> int:
        """The field's end position, inclusive."""
        return self.start + self.width - 1

    @abstractmethod
    def parse(self, text: Column) -> Column:
        """Parse the field's raw text into a typed value, or null if it is malformed."""

    @abstractmethod
    def holds(self, value: Column) -> Column:
        """Return whether `value` can be encoded losslessly."""

    @abstractmethod
    def encode(self, value: Column) -> Column:
        """Encode a value that fits the field as exactly `width` characters, preserving nulls."""


@dataclass(frozen=True)
class TextField(Field):
    """Free text, padded with spaces on the right."""

    def parse(self, text: Column) -> Column:
        return nullif(rtrim(text), lit(""))

    def holds(self, value: Column) -> Column:
        return (length(value) <= self.width) & ~value.rlike(r"[\r\n]")

    def encode(self, value: Column) -> Column:
        return rpad(value, self.width, " ")


@dataclass(frozen=True)
class IntegerField(Field):
    """An integer, left-padded with zeros after any minus sign."""

    @property
    def bounds(self) -> tuple[int, int]:
        """The minimum and maximum 64-bit integers that fit the field width."""
        return max(1 - 10 ** (self.width - 1), -(2**63)), min(10**self.width, 2**63) - 1

    def parse(self, text: Column) -> Column:
        return parse_integer(text, "int" if self.width <= INT_DIGITS else "bigint")

    def holds(self, value: Column) -> Column:
        return value.between(*self.bounds)

    def encode(self, value: Column) -> Column:
        text = value.cast("string")
        negative = concat(lit("-"), lpad(substr(text, lit(2)), self.width - 1, "0"))
        return when(value < 0, negative).otherwise(lpad(text, self.width, "0"))


@dataclass(frozen=True)
class AmountField(IntegerField):
    """A monetary amount encoded as an integer with implied decimal places."""

    decimals: int = 2

    def parse(self, text: Column) -> Column:
        return parse_amount(text, self.width, self.decimals)

    def holds(self, value: Column) -> Column:
        min_value, max_value = (
            Decimal(bound).scaleb(-self.decimals) for bound in self.bounds
        )
        return value.between(min_value, max_value) & (
            F.round(value, self.decimals) == value
        )

    def encode(self, value: Column) -> Column:
        return super().encode(
            F.round(value * Decimal(10**self.decimals)).cast("bigint")
        )


@dataclass(frozen=True)
class DateField(Field):
    """A date formatted with a pattern of yyyy, MM, dd and separators."""

    pattern: str = "yyyyMMdd"

    def __post_init__(self):
        super().__post_init__()
        if len(self.pattern) != self.width or not all(
            part in self.pattern for part in DATE_PARTS
        ):
            raise ValueError(
                f"field {self.name}: the pattern must name a day and fill the width"
            )

    def parse(self, text: Column) -> Column:
        return parse_date(text, self.pattern)

    def holds(self, value: Column) -> Column:
        return year(value).between(1, 9999)

    def encode(self, value: Column) -> Column:
        return date_format(value, self.pattern)


@dataclass(frozen=True)
class Layout:
    """The field definitions for one fixed-width record type."""

    fields: tuple[Field, ...]

    def __post_init__(self):
        if not self.fields or len(set(self.names)) < len(self.fields):
            raise ValueError("a layout needs at least one field, and no name twice")

    @property
    def names(self) -> list[str]:
        """The field names in declared order."""
        return [field.name for field in self.fields]

    @property
    def typed_names(self) -> list[str]:
        """The names of the non-text fields, which can fail to parse."""
        return [field.name for field in self.fields if not isinstance(field, TextField)]

    @property
    def line_length(self) -> int:
        """The exact line length this layout requires."""
        return max(field.end for field in self.fields)


# Inbound format from stores: 31 characters with five-digit ids.
STORE_LAYOUT = Layout(
    (
        IntegerField("venda_id", 1, 5),
        IntegerField("cliente_id", 6, 5),
        IntegerField("produto_id", 11, 5),
        AmountField("valor", 16, 8, decimals=2),
        DateField("data_venda", 24, 8, pattern="yyyyMMdd"),
    )
)

# Export format for downstream systems: 52 characters, wide enough for ledger ids.
EXPORT_LAYOUT = Layout(
    (
        IntegerField("venda_id", 1, 12),
        IntegerField("cliente_id", 13, 12),
        IntegerField("produto_id", 25, 10),
        AmountField("valor", 35, 10, decimals=2),
        DateField("data_venda", 45, 8, pattern="yyyyMMdd"),
    )
)

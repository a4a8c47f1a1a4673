"""Helpers for parsing JSON payloads into typed rows and reporting rejection reasons."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    struct,
    transform,
    when,
)

from threadtone.functions import strict_json


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing downstream filters from re-evaluating its expression.

    A generator blocks predicate pushdown, and exploding a single-element array preserves every row.
    """
    return df.withColumn(col_name, explode(array(expr)))


def parse_json_fields(
    df: DataFrame, payload: Column, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Add two structs: ``raw`` with the fields of the JSON ``payload``, and ``typed`` with the ``parsers`` output."""

    def parse_fields(raw: Column) -> Column:
        typed = struct(
            *(
                parser(strict_json.get_member(raw, name)).alias(name)
                for name, parser in parsers.items()
            )
        )
        return struct(raw.alias("raw"), typed.alias("typed"))

    # Run the parsers inside transform to bypass codegen, which would emit a method too large for the JVM to compile.
    return df.select(
        "*",
        inline(
            transform(array(strict_json.parse_object(payload, parsers)), parse_fields)
        ),
    )


def malformed_reason() -> Column:
    """Return a rejection reason if the payload is not a single JSON object, otherwise null."""
    return when(col("raw").isNull(), "malformed")


def missing_reason(field: str) -> Column:
    """Return a rejection reason if ``field`` is missing or null, otherwise null."""
    return when(strict_json.is_null(_raw_field(field)), f"missing:{field}")


def invalid_reason(field: str, nullable: bool = False) -> Column:
    """Return a rejection reason if ``field`` is present but failed to parse, otherwise null."""
    is_present = (
        ~strict_json.is_null(_raw_field(field))
        if nullable
        else _raw_field(field).isNotNull()
    )
    return when(isnull(f"typed.{field}") & is_present, f"invalid:{field}")


def _raw_field(field: str) -> Column:
    return strict_json.get_member(col("raw"), field)

"""Amount readings: the ledger's exact decimal and the metrics job's double.

Both take plain column references prepared by the message operators: the
amount's variant type name (``kind``, from ``schema_of_variant``), its text
(``text``, JSON text for non-strings) and, for the metrics job, its variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystream.schemas import BUCKET_EDGES, BUCKET_HIGH, BUCKET_LOW, BUCKET_MID, MONEY

# Plain decimal numeral with optional sign, fraction and exponent (ledger).
LEDGER_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Float numeral with underscores between digits, or nan / inf / infinity (metrics).
_DIGITS = r"[0-9](?:_?[0-9])*"
FLOAT_NUMERAL = (
    rf"(?i)^[+-]?(?:(?:{_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)(?:e[+-]?{_DIGITS})?$"
    r"|^[+-]?(?:nan|inf|infinity)$"
)
# White space trimmed around numeric strings.
_TRIM = r"(?U)^\s+|\s+$"


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, _TRIM, "")


def is_number_kind(kind: Column) -> Column:
    """True for the variant types of JSON numbers."""
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def ledger_amount(kind: Column, text: Column, trimmed_text: Column) -> Column:
    """Amount as decimal(18,6), rounded half up; NULL when absent or not storable.

    JSON numbers and trimmed numeric strings are accepted.  NaN, infinities,
    booleans and other text give NULL, and so does a magnitude of 10^12 or
    more, which decimal(18,6) cannot hold.
    """
    numeral = (
        F.when(is_number_kind(kind), text)
        .when((kind == "STRING") & trimmed_text.rlike(LEDGER_NUMERAL), trimmed_text)
    )
    return numeral.try_cast(MONEY)


def metric_amount(v: Column, kind: Column, trimmed_text: Column) -> Column:
    """Amount as the metrics job reads it: a double, NULL when invalid.

    Numbers (NaN and infinities too), true and false, and numeric strings with
    optional underscores between digits are read; an absent amount is 0.
    """
    return (
        F.when(v.isNull(), F.lit(0.0))
        .when(is_number_kind(kind), F.try_variant_get(v, "$", "double"))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double"))
        .when(
            (kind == "STRING") & trimmed_text.rlike(FLOAT_NUMERAL),
            F.regexp_replace(trimmed_text, "_", "").try_cast("double"),
        )
    )


def amount_bucket(amount: Column) -> Column:
    """Band of an amount: below 50, below 100, else 100+ (NaN included)."""
    low, mid = BUCKET_EDGES
    return (
        F.when(amount < F.lit(float(low)), F.lit(BUCKET_LOW))
        .when(amount < F.lit(float(mid)), F.lit(BUCKET_MID))
        .otherwise(F.lit(BUCKET_HIGH))
    )

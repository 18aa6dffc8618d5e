"""Splitting and typing raw CSV report lines with built-in expressions.

A comma separates fields only outside double quotes. The expression that takes
one field after the other never goes back over what it has passed, so a line's
cost grows with its length alone, however many quotes it holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import REPORT_FIELDS, REPORT_HEADER

# A comma and the field after it; a quote that nothing closes runs to the end of the text.
_FIELD = r',([^,"]*+(?:"[^"]*+(?:"|\z)[^,"]*+)*+)'
_QUOTED = r'(?s)^".*"\z'
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER = r"^-?[0-9]+\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean_line(line) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, r"^\x{FEFF}", ""), r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Array of fields of a cleaned CSV line, quotes removed.

    Lines without a double quote, the common case, take a plain comma split.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    quoted = F.transform(
        fields,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def line_kind(cleaned: Column, fields: Column) -> Column:
    """'blank', 'header', 'field_count', 'bad_date' or 'accepted'."""
    return (F.when(cleaned == "", "blank")
            .when(cleaned == REPORT_HEADER, "header")
            .when(F.size(fields) != len(REPORT_FIELDS), "field_count")
            .when(iso_day(F.get(fields, 4)).isNull(), "bad_date")
            .otherwise("accepted"))


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def decimal_value(text: Column, type_name: str = "float") -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast(type_name))


def int_value(text: Column) -> Column:
    """Optional minus and digits within int range, else null ('12.0' and 'NA' give null)."""
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def iso_day(text: Column) -> Column:
    """A real ``yyyy-MM-dd`` day, else null."""
    return F.when(text.rlike(ISO_DAY), text.try_cast("date"))


def typed_fields(fields: Column) -> dict[str, Column]:
    """Bind fields by position to the report columns; bad or missing values become null."""
    f = [F.get(fields, i) for i in range(len(REPORT_FIELDS))]
    return {
        "province": empty_as_null(f[0]),
        "country": empty_as_null(f[1]),
        "lat_": decimal_value(f[2]),
        "long_": decimal_value(f[3]),
        "date": iso_day(f[4]),
        "confirmed": int_value(f[5]),
        "deaths": int_value(f[6]),
        "recovered": int_value(f[7]),
        "active": int_value(f[8]),
        "who_region": empty_as_null(f[9]),
    }

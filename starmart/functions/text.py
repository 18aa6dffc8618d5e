"""Text parsing helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starmart._udf import ship_by_value

ship_by_value(__name__)

# Leading and trailing Unicode white space.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def parse_count_text(text) -> Column:
    """Population text as bigint: edge white space removed, then digits only, else null."""
    s = F.regexp_replace(F.col(text) if isinstance(text, str) else text, EDGE_SPACE, "")
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def normalise_text(value: str | None) -> str | None:
    """NFC, edge white space removed, inner white space runs made one space, case-folded."""
    if value is None:
        return None
    v = unicodedata.normalize("NFC", value)
    return " ".join(v.split()).casefold()


@F.pandas_udf(T.StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    """Vectorised ``normalise_text`` for a column of names."""
    return names.map(normalise_text, na_action="ignore")

"""Text normalization helpers for comparing name spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def unicode_nfc(text: Column) -> Column:
    """Unicode NFC form of ``text`` (Spark has no built-in normalizer, so this
    is an Arrow-batched pandas UDF; apply it to distinct values only)."""
    return F.pandas_udf(_nfc, "string")(text)


def normalize_spacing(text: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+", " ")

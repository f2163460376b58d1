"""Text keys for matching place names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def fold_name(name: str | None) -> str | None:
    """NFC-normalised, trimmed, inner white-space collapsed, fully case-folded; None when empty."""
    if name is None:
        return None
    key = _SPACES.sub(" ", unicodedata.normalize("NFC", name).strip()).casefold()
    return key or None


@pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


def name_key(c) -> Column:
    """Column form of :func:`fold_name`, run on Arrow batches.

    Spark has no NFC normalisation or full case folding built in, so this is
    the one Python step; it touches one value per row and nothing else.
    """
    return _name_key(c)

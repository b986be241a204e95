"""Text without stray white space or differing Unicode forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stripped(text: Column | str) -> Column:
    """The text without white space, Unicode's included, at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in Unicode NFC, which Spark cannot form itself.  Meant for distinct values, not for every row."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

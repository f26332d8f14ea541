"""Names spelled in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def canonical_name(name: str) -> Column:
    """The column's text in NFC form and lower case, without outer white space.

    Spark has no Unicode normalisation, so this runs in Python, in Arrow
    batches: apply it to distinct names, not to records.
    """
    def canonical(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return F.pandas_udf(canonical, StringType())(name)

"""Canonical spelling of a product key.

Producers spell one product in several ways: letter case, leading, trailing
or doubled spaces, and composed or decomposed accents.  The canonical form
merges them: Unicode NFC, white space removed at both ends, each inner run
of white space replaced by one space, then the Unicode default lower-case
mapping.  Spark has no NFC function, so this runs as an Arrow-batched pandas
UDF, which works out each text once per batch: records name few products.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_text(text: str) -> str:
    """Canonical form of one key text."""
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@F.pandas_udf(T.StringType())
def _canonical_udf(texts: pd.Series) -> pd.Series:
    return texts.map({t: canonical_text(t) for t in texts.dropna().unique()})


def canonical_product_key(c: Column | str) -> Column:
    """Canonical form of a key-text column; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return _canonical_udf(col)

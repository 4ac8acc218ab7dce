"""Loose comparison of hashtag names.

Warehouse keys match names exactly. To find names that exact matching keeps apart,
a name is folded to a normal form: Unicode NFKC, zero-width characters removed,
Unicode white space stripped at both ends, then the default lower-case mapping.
Spark has no built-in NFKC, so this is a small vectorised pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Invisible characters removed after NFKC: zero width space, zero width non-joiner,
# zero width joiner, zero width no-break space (byte order mark).
INVISIBLE = "\u200b\u200c\u200d\ufeff"

# Characters with the Unicode White_Space property, stripped at both ends:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DROP = str.maketrans("", "", INVISIBLE)


def normalize_name_text(name: str | None) -> str | None:
    """The normal form of one name, as plain Python."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).translate(_DROP)
    return folded.strip(WHITE_SPACE).lower()


def _normalize_series(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalize_name(name: Column) -> Column:
    """Column form of `normalize_name_text`, evaluated in Arrow batches."""
    return F.pandas_udf(_normalize_series, "string")(name)

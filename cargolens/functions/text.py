"""Text normalisation for finding key spellings that mean the same thing.

Spark has no Unicode normalisation function, so canonical forms come from a
vectorised pandas UDF.  Callers apply it to *distinct* key values only (a
few hundred countries or categories), never per line.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code to the Python workers with the function itself, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _canonical(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@F.pandas_udf(T.StringType())
def canonical_text(values: pd.Series) -> pd.Series:
    """NFC-composed, trimmed, case-folded form of each text value (NULL stays NULL)."""
    return values.map(_canonical, na_action="ignore")


def canonical(c: Column | str) -> Column:
    """Column wrapper of :func:`canonical_text`."""
    return canonical_text(F.col(c) if isinstance(c, str) else c)


@F.pandas_udf(T.StringType())
def _folded(values: pd.Series) -> pd.Series:
    return values.map(lambda value: value.strip().casefold(), na_action="ignore")


def folded(c: Column | str) -> Column:
    """The text without white space of any kind around it, in folded case (``STRASSE`` equals ``straße``)."""
    return _folded(F.col(c) if isinstance(c, str) else c)

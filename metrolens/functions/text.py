"""Text normalisation that Spark's built-ins do not offer.

Station names from the two feeds meet only by exact text. To suggest a likely counterpart we
compare names after trimming white space and full Unicode case folding (so 'STRASSE' and
'Straße' meet). Spark has ``lower`` but no case folding, so this one step is a vectorised
pandas UDF. It runs on distinct station names only, never on fact rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _fold(names: pd.Series) -> pd.Series:
    return names.str.strip().str.casefold()


def name_key(name: Column) -> Column:
    """Name with leading and trailing white space removed and full case folding applied."""
    return _fold(name)

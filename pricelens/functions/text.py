"""Brand text normalisation.

Spark has no Unicode NFKC or full case folding, so the normal form of a brand
text is computed by a vectorised pandas UDF (Arrow batches).  Callers apply it
to *distinct* brand texts only -- a few thousand values however many rows there
are -- and join the result back.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# ship the helper to Python workers by value, so executors need only the
# standard library and pandas, not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form(text: str | None) -> str | None:
    """NFKC, trim, collapse inner white space to one space, case fold."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text)
    return " ".join(folded.split()).casefold()


@pandas_udf(T.StringType())
def _normal_form_udf(texts: pd.Series) -> pd.Series:
    return texts.map(normal_form, na_action="ignore")


def brand_norm(brand: Column | str) -> Column:
    """The normal form of a brand text: case, width and white space ignored."""
    c = F.col(brand) if isinstance(brand, str) else brand
    return _normal_form_udf(c)

"""Column builders that turn raw export text into numbers or export text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.functions.predicates import col_of

# Text that, trimmed of spaces, is an optional sign followed by decimal digits.
_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
# First run of ASCII digits anywhere in a rating such as 'DAMAGED 7 HIGHEST'.
_DIGIT_RUN = "[0-9]+"

NA = "NA"


def whole_number(c, type_: str = "int") -> Column:
    """The number a count field holds, or NULL when it holds none.

    A value counts when, trimmed of spaces, it is an optional sign and digits,
    so ``'01'`` is 1 while ``'NA'``, ``''``, ``'1.9'`` and NULL are NULL. Values
    too large for ``type_`` are NULL as well; comparisons use ``double``, which
    holds any run of digits.
    """
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(_WHOLE_NUMBER), trimmed.try_cast(type_))


def damage_level(c, type_: str = "int") -> Column:
    """Numeric level of a damage rating: the first run of digits, else NULL.

    ``'DAMAGED 7 HIGHEST'`` is 7, ``'DMG LVL 05'`` is 5, and ``'NO DAMAGE'``,
    ``'NA'`` and NULL have no level. Levels too large for ``type_`` are NULL;
    comparisons use ``double``, which holds any run of digits.
    """
    return F.regexp_substr(col_of(c), F.lit(_DIGIT_RUN)).try_cast(type_)


def fill_missing(df: DataFrame, marker: str = NA) -> DataFrame:
    """Write NULL strings as the ``NA`` marker, as the exports do.

    Only string columns change; other columns keep their NULLs. Every other
    value, including ``''``, spaces and an existing ``'NA'``, is unchanged.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[
            F.coalesce(F.col(f"`{name}`"), F.lit(marker)).alias(name)
            if name in string_cols
            else F.col(f"`{name}`")
            for name in df.columns
        ]
    )

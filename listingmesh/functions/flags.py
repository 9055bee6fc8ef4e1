"""Null-preserving reading of flag and count text, as the source loaders type them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that load as true and as false, compared after trimming and lower-casing.
TRUE_WORDS = ("yes", "y", "true", "t", "1")
FALSE_WORDS = ("no", "n", "false", "f", "0")


def parse_flag(text: Column) -> Column:
    """Flag text to boolean: yes/y/true/t/1 and no/n/false/f/0 (trimmed, any case); else NULL."""
    norm = F.lower(F.trim(text))
    return (
        F.when(norm.isin(*TRUE_WORDS), F.lit(True))
        .when(norm.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_whole_number(text: Column) -> Column:
    """Number text to its integer part toward zero ('4.0' and '4' give 4); unreadable gives NULL.

    Goes through a wide decimal because casting '4.0' straight to int yields NULL.
    """
    as_decimal = F.trim(text).try_cast("decimal(38,10)")
    return as_decimal.try_cast("int")

"""Stable surrogate keys.

A surrogate id is a 60-bit prefix of the MD5 of the natural key, so the same
key gets the same id in every run, on every day and at any input size, without
a sequence or a shuffle.  Collisions are audited by the key checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separates the parts of a compound natural key before hashing.
KEY_SEPARATOR = "\u001f"


def surrogate_key(*parts: Column | str) -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(KEY_SEPARATOR, *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")

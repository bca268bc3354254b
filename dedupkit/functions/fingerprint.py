"""Content fingerprints of rows and of bags of rows.

A row fingerprint is the SHA-256 of the row rendered as JSON. Rendering as
JSON keeps NULLs apart from values and keeps field boundaries, so ('a', NULL)
and (NULL, 'a') differ, which concatenation-based hashes cannot promise.
Timestamps are rendered as microseconds, at any depth, because JSON would cut
them to milliseconds and write them in the session's time zone.

A bag fingerprint sums row hashes, which ignores row order but counts
multiplicity. Two 60-bit slices of each hash are summed as decimals, so the
sums never overflow and a collision needs both slices to agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _renderable(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(kind, T.TimestampNTZType):
        return c.cast("string")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        # NaN and infinities are not JSON numbers; keep them as text.
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    if isinstance(kind, T.StructType):
        return F.when(c.isNotNull(), F.struct(*(_renderable(c[f.name], f.dataType).alias(f.name) for f in kind)))
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda x: _renderable(x, kind.elementType))
    return c


def row_fingerprint(df: DataFrame, cols: Sequence[str]) -> Column:
    """Hex SHA-256 of the given columns of a row."""
    return F.sha2(F.to_json(F.struct(*[_renderable(F.col(c), df.schema[c].dataType).alias(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def fingerprint_parts(fp: Column) -> tuple[Column, Column]:
    """Two 60-bit integer slices of a hex fingerprint, as decimals for exact summing."""
    lo = F.conv(F.substring(fp, 1, 15), 16, 10).cast("decimal(38,0)")
    hi = F.conv(F.substring(fp, 16, 15), 16, 10).cast("decimal(38,0)")
    return lo, hi

"""Small column helpers: id trimming, rating validity, guarded maths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around ids: space, tab, line feed, carriage return.
ID_WHITESPACE = " \t\n\r"
# Characters removed around the fields of a raw comma-separated line.
FIELD_WHITESPACE = " \t\r"

MIN_STARS = 1.0
MAX_STARS = 5.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_chars(c: str | Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of a string column."""
    return F.btrim(col_(c), F.lit(chars))


def trim_id(c: str | Column) -> Column:
    return trim_chars(c, ID_WHITESPACE)


def nonempty(c: str | Column) -> Column:
    c = col_(c)
    return c.isNotNull() & (F.length(c) > 0)


def valid_stars(c: str | Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """True for a finite rating within [low, high]; null, NaN and out-of-range are False (never null).

    Written as plain comparisons so that the null and range tests push down into parquet scans.
    """
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(low)) & (c <= F.lit(high))


# Relative tolerance below which a variance or covariance counts as exactly zero.
PEARSON_EPS = 1e-12
# Decimal places of a similarity used for ordering, so that equal weights tie exactly.
RANK_DECIMALS = 12


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, syy: Column,
                      min_overlap: int) -> Column:
    """Pearson correlation over n co-rated pairs from its running sums.

    w = (n Sxy - Sx Sy) / sqrt((n Sxx - Sx^2)(n Syy - Sy^2)); 0 when n is under the
    overlap floor or the root is 0.  Merged ratings such as 10/3 are not exact in
    binary, so a variance or covariance within PEARSON_EPS of its scale counts
    as zero, and the result is clamped to [-1, 1].
    """
    num = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    zero_var = (vx <= F.lit(PEARSON_EPS) * n * sxx) | (vy <= F.lit(PEARSON_EPS) * n * syy)
    zero_cov = F.abs(num) <= F.lit(PEARSON_EPS) * F.sqrt(n * sxx * n * syy)
    w = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), num / F.sqrt(vx * vy)))
    return (
        F.when(n < F.lit(min_overlap), F.lit(0.0))
        .when(zero_var | zero_cov, F.lit(0.0))
        .otherwise(w)
    )


def rank_key(c: str | Column) -> Column:
    """A similarity rounded for ordering: weights equal up to rounding noise tie."""
    return F.round(col_(c), RANK_DECIMALS)

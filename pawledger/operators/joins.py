"""Join helpers: size-checked broadcasts and half-key price matching.

Visits link to the price list by the pair (type, subcode), but most clinic
reports join on one half of the pair, so one visit meets several entries (a
fan-out of up to a dozen here). Joining raw visits first would multiply the
largest table; the helpers below summarise the price list per join key and
let callers aggregate visits on the same key *before* the join, so the join
input and output stay at the size of the aggregated visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.session import checkpointed

# Largest number of rows this library will broadcast without a shuffle join.
BROADCAST_ROW_LIMIT = 200_000

# The same for tables of nothing but one key.
KEY_BROADCAST_LIMIT = 2_000_000

# Join keys of the three ways to match a visit to price entries.
PRICE_MATCH_KEYS = {
    "subcode": ("procedure_subcode",),
    "type": ("procedure_type",),
    "full": ("procedure_type", "procedure_subcode"),
}


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only if its row count is within ``max_rows``.

    Beyond the bound the frame is returned unmarked, so the planner falls back
    to a shuffled join (with adaptive skew splitting) instead of shipping an
    unbounded table to every executor. Use it on base tables whose count is
    cheap; sides derived from large tables are better left to the planner's
    size statistics and adaptive execution, unless ``materialize`` is set: the
    frame is then checkpointed first, so the count and the join read one result.
    """
    if materialize:
        df = checkpointed(df)
    return F.broadcast(df) if is_small(df, max_rows) else df


def match_keys(price_match: str) -> tuple[str, ...]:
    try:
        return PRICE_MATCH_KEYS[price_match]
    except KeyError:
        raise ValueError(f"price_match must be one of {sorted(PRICE_MATCH_KEYS)}") from None


def half_key(price_match: str, default_half: str) -> str:
    """Check a report's ``price_match``: its own half key or the full key."""
    if price_match not in (default_half, "full"):
        raise ValueError(f"price_match must be {default_half!r} or 'full'")
    return price_match


def price_summary(prices: DataFrame, price_match: str = "subcode", price_filter=None) -> DataFrame:
    """Per join key of the price list: entry count and price sum.

    ``entries`` counts matching price rows and ``price_sum`` sums their
    non-NULL prices (NULL when all are NULL), which is what one visit
    contributes after a half-key join. The result is broadcast behind a size
    check: it has at most one row per price entry.
    """
    keys = match_keys(price_match)
    if price_filter is not None:
        prices = prices.filter(price_filter)
    summary = (prices.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("entries"),
                    F.sum("price").alias("price_sum")))
    return checked_broadcast(summary)


def price_entries(prices: DataFrame, price_filter=None) -> DataFrame:
    """The price list (optionally filtered), broadcast behind a size check."""
    if price_filter is not None:
        prices = prices.filter(price_filter)
    return checked_broadcast(prices)


def priced_visit_counts(visits: DataFrame, prices: DataFrame, group_cols: list[str],
                        price_match: str = "subcode", price_filter=None) -> DataFrame:
    """Visits per ``group_cols`` as if each had been joined to every matching price entry.

    Returns ``group_cols`` plus ``visit_rows`` (joined rows), ``dated_visits``
    (joined rows with a visit date) and ``cost`` (sum of joined prices, NULL
    when every joined price is NULL). Visits matching no entry drop out, as in
    an inner join.

    The price summary has one row per join key, so each visit meets exactly
    one summary row in a map-side broadcast join and carries the entry count
    and price sum of its key; a single partially aggregated shuffle on
    ``group_cols`` then finishes the job. Nothing is multiplied out.
    """
    keys = list(match_keys(price_match))
    summary = price_summary(prices, price_match, price_filter)
    dated = F.when(F.col("procedure_date").isNotNull(), F.col("entries")).otherwise(F.lit(0))
    return (visits.join(summary, keys, "inner")
            .groupBy(*group_cols)
            .agg(F.sum("entries").alias("visit_rows"),
                 F.sum(dated).alias("dated_visits"),
                 F.sum("price_sum").alias("cost")))


def row_multiplicity(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key value, for joins where every repeated parent row counts."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))

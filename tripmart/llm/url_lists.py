"""Classify captured URLs with a point-in-time join against the blocklists and allowlists as of fetch time.

Lists change over time: a domain may be hijacked for a month, or a publisher may opt out and later opt back in. This
module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize

# List actions in ascending precedence, which breaks ties between equal timestamps or equally specific patterns.
ACTIONS = ("remove", "allow", "block")

# Sentinel end time for open intervals, in epoch microseconds (around the year 75,000).
OPEN_END_MICROS = 2**61

# Time is bucketed into cells at several scales, each 2 ** SCALE_BITS times as coarse as the previous one.
SCALE_BITS = 4

# Optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
URL_REGEX = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"

ENTRY_KEY_COLUMNS = ["list_name", "pattern"]
CAPTURE_COLUMNS = ["page_id", "url", "fetched_at"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into the half-open intervals in which a list blocks or allows a pattern.

    An entry has a ``list_name``, a ``pattern``, one of the ``ACTIONS``, ``effective_at`` and optionally
    ``expires_at``. It is valid until it expires or is superseded by the next entry for the same list and pattern.
    A pattern is a domain with an optional path prefix; it matches all subdomains and everything under the path.

    Returns ``list_name``, the normalised ``pattern``, ``action``, and ``valid_from`` and ``valid_to`` in epoch
    microseconds. Timestamps without a time zone are treated as UTC. Entries without a host, a timestamp or a known
    action are ignored; a null ``list_name`` is treated as the empty string. Entries are deduplicated.
    """
    expiry = (
        _to_epoch_micros(entries, "expires_at")
        if "expires_at" in entries.columns
        else F.lit(None)
    )
    normalised_df = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.concat_ws(
            "/", _extract_host("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        _to_epoch_micros(entries, "effective_at").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.lower("action")).alias("strength"),
        F.coalesce(expiry, F.lit(OPEN_END_MICROS)).alias("expiry"),
    ).where("valid_from IS NOT NULL AND strength > 0 AND pattern RLIKE '^[^/]'")
    changes_df = normalised_df.groupBy(*ENTRY_KEY_COLUMNS, "valid_from").agg(
        F.max(F.struct("strength", "expiry")).alias("said")
    )
    changes_df = changes_df.withColumn("day", F.expr("valid_from DIV 86400000000"))

    # Partition the window by day to avoid skew: no single task has to hold all changes of a frequently updated pattern.
    days_df = changes_df.groupBy(*ENTRY_KEY_COLUMNS, "day").agg(
        F.min("valid_from").alias("first_change")
    )
    days_df = days_df.withColumn(
        "after_day",
        F.lead("first_change").over(
            Window.partitionBy(ENTRY_KEY_COLUMNS).orderBy("day")
        ),
    )
    next_change_in_day = F.lead("valid_from").over(
        Window.partitionBy(*ENTRY_KEY_COLUMNS, "day").orderBy("valid_from")
    )
    with_next_change_df = changes_df.withColumn("within_day", next_change_in_day).join(
        days_df, [*ENTRY_KEY_COLUMNS, "day"]
    )
    return with_next_change_df.select(
        *ENTRY_KEY_COLUMNS,
        F.element_at(F.lit(list(ACTIONS)), F.col("said.strength").cast("int")).alias(
            "action"
        ),
        "valid_from",
        F.least("within_day", "after_day", "said.expiry").alias("valid_to"),
    ).where("action != 'remove' AND valid_from < valid_to")


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each capture (``page_id``, ``url``, ``fetched_at``) to the list entries active at its fetch time.

    Among matching entries, the longest domain takes precedence, then the longest path, then block over allow.
    Host matching is case-insensitive and ignores the user, port and trailing dot. Path matching is case-sensitive,
    compares whole segments, and ignores the query and fragment.

    Returns the three input columns plus ``host``, ``blocked``, ``active_entries``, and the winning entry's
    ``list_name``, ``pattern`` and ``action``, which are null if no entry is active. A capture without a host or a
    timestamp matches nothing. Captures are deduplicated on the three input columns. Empty ``captures`` produces no
    rows; empty ``entries`` blocks nothing.

    The range join is bucketed: each interval is assigned to the one or two cells it overlaps at the scale matching
    its length, and each capture probes one cell per scale. A capture is therefore compared with only a few intervals
    per list, regardless of the length of the pattern's history.
    """
    scale_expr = f"int(least(ceil(length(bin(valid_to - valid_from)) / {SCALE_BITS}) * {SCALE_BITS}, 62))"
    intervals_df = materialize(
        build_validity_intervals(entries)
        .withColumn("scale", F.expr(scale_expr))
        .withColumn(
            "cell",
            F.expr(
                "explode(sequence(shiftright(valid_from, scale), shiftright(valid_to - 1, scale)))"
            ),
        )
    )
    scales_df = materialize(intervals_df.select("pattern", "scale").distinct())
    max_labels, max_segments = scales_df.select(
        F.max(_label_count("pattern")), F.max(_segment_count("pattern"))
    ).first()
    projected_df = captures.select(
        *CAPTURE_COLUMNS, _to_epoch_micros(captures, "fetched_at").alias("moment")
    )
    active_df = (
        _explode_candidate_patterns(projected_df, max_labels or 1, max_segments or 0)
        .join(broadcast_if_small(scales_df), "pattern")
        .withColumn("cell", F.expr("shiftright(moment, scale)"))
        .join(broadcast_if_small(intervals_df), ["pattern", "scale", "cell"])
        .where("valid_from <= moment AND moment < valid_to")
    )
    precedence = F.struct(
        _label_count("pattern"), _segment_count("pattern"), "action", *ENTRY_KEY_COLUMNS
    )
    matches_df = active_df.select(
        *CAPTURE_COLUMNS, precedence.alias("claim")
    ).unionByName(projected_df.drop("moment"), True)
    # Each copy of a capture contributes all its matches plus one row with a null claim, so divide by the null count.
    return (
        matches_df.groupBy(CAPTURE_COLUMNS)
        .agg(
            F.max("claim").alias("deciding"),
            F.expr("count(claim) DIV count_if(claim IS NULL) AS active_entries"),
        )
        .select(
            *CAPTURE_COLUMNS,
            F.nullif(_extract_host("url"), F.lit("")).alias("host"),
            F.expr("deciding.action <=> 'block' AS blocked"),
            "active_entries",
            "deciding.list_name",
            "deciding.pattern",
            "deciding.action",
        )
    )


def _explode_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into one ``pattern`` per host suffix and path prefix, up to the given maximum lengths."""
    parsed_df = captures.withColumns(
        {
            "labels": F.split(_extract_host("url"), r"\."),
            "segments": _extract_path_segments("url"),
        }
    )
    domains_df = parsed_df.withColumn(
        "depth", F.expr(f"explode(sequence(1, least(size(labels), {max_labels})))")
    )
    paths_df = domains_df.withColumn(
        "reach", F.expr(f"explode(sequence(0, least(size(segments), {max_segments})))")
    )
    pattern_expr = "concat_ws('/', array_join(slice(labels, -depth, depth), '.'), slice(segments, 1, reach)) AS pattern"
    return paths_df.selectExpr(*captures.columns, pattern_expr)


def _extract_host(url_col: str) -> Column:
    return F.btrim(F.lower(F.regexp_extract(url_col, URL_REGEX, 1)), F.lit("*."))


def _extract_path_segments(url_col: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url_col, URL_REGEX, 2), "/"), "")


def _label_count(pattern_col: str) -> Column:
    return F.size(F.split(F.substring_index(pattern_col, "/", 1), r"\."))


def _segment_count(pattern_col: str) -> Column:
    return F.regexp_count(pattern_col, F.lit("/"))


def _to_epoch_micros(df: DataFrame, timestamp_col: str) -> Column:
    """Convert a column to epoch microseconds, independent of the session time zone."""
    if isinstance(df.schema[timestamp_col].dataType, TimestampType):
        return F.unix_micros(timestamp_col)
    ntz_expr = f"CAST({timestamp_col} AS TIMESTAMP_NTZ)"
    minutes_expr = f"(unix_date(date({ntz_expr})) * 24L + hour({ntz_expr})) * 60 + minute({ntz_expr})"
    return F.expr(
        f"({minutes_expr}) * 60000000 + bigint(extract(SECOND FROM {ntz_expr}) * 1000000)"
    )

"""Reassembly of multiline CSV records from lines read in parallel.

A line break ends a record unless it is inside quotes, which depends on all the preceding text.
Each byte range of a file is therefore evaluated for both possible initial quote states. Chaining
the ranges' end states then resolves the actual state, so no task ever needs a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobtide.functions.csv_text import has_unclosed_quote
from jobtide.operators.joins import lookup_join
from jobtide.sources.scratch import materialize

_RANGE_KEY = ["file", "range_no"]
_QUOTE_STATES = {"outside": False, "inside": True}
# Size of the leading byte order mark, which is dropped when lines are read.
_MARK_BYTES = 3


def _with_initial_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether each row starts in quotes, given an ``outside`` or ``inside`` initial state.

    ``from_outside`` and ``from_inside`` indicate whether a row ends in quotes. If they are equal,
    the row resets the state. Otherwise it preserves or toggles it, so only toggle parity matters.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.count_if(F.col("from_outside") & ~F.col("from_inside")).over(
        preceding
    )
    is_reset = F.col("from_outside") == F.col("from_inside")
    base_state = F.last(
        F.when(is_reset, F.col("from_outside") != F.col("flipped")), True
    ).over(preceding)
    states = {
        name: F.coalesce(base_state, F.lit(state)) != F.col("flipped")
        for name, state in _QUOTE_STATES.items()
    }
    return (
        transitions.withColumn("flipped", toggle_count % 2 == 1)
        .withColumns(states)
        .drop("flipped")
    )


def _ends_in_quotes(begins_in_quotes: Column) -> Column:
    return F.when(begins_in_quotes, F.col("from_inside")).otherwise(
        F.col("from_outside")
    )


def _track_line_states(lines: DataFrame) -> DataFrame:
    """Add each line's quote state and running record count for both initial states of its range."""
    line = F.col("line")
    has_quote = line.contains('"')
    transitions = lines.withColumns(
        {
            "from_outside": has_quote & has_unclosed_quote(line),
            "from_inside": ~has_quote | has_unclosed_quote(F.concat(F.lit('"'), line)),
        }
    )
    window = Window.partitionBy(*_RANGE_KEY).orderBy("line_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    record_counts = {
        f"records_{name}": F.count_if(~F.col(name) & ~line.isin("", "\r")).over(
            running_window
        )
        for name in _QUOTE_STATES
    }
    is_last = F.lead("line_no").over(window).isNull()
    line_states = _with_initial_quote_states(transitions, window).withColumns(
        {**record_counts, "is_last": is_last}
    )
    return materialize(line_states)


def _resolve_range_states(line_states: DataFrame) -> DataFrame:
    """Resolve each range's initial quote state, record offset and whether it hits EOF mid-line."""
    ranges = line_states.groupBy(*_RANGE_KEY, "file_bytes").agg(
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.count("*").alias("count"),
        *(F.max(f"records_{name}").alias(f"records_{name}") for name in _QUOTE_STATES),
        *(
            F.bool_or(F.col("is_last") & _ends_in_quotes(F.col(name))).alias(
                f"from_{name}"
            )
            for name in _QUOTE_STATES
        ),
    )
    window = Window.partitionBy("file").orderBy("range_no")
    record_count = F.when(F.col("outside"), F.col("records_inside")).otherwise(
        F.col("records_outside")
    )
    remaining_bytes = F.col("file_bytes") - F.sum("bytes").over(window)
    is_last_range = F.lead("range_no").over(window).isNull()
    return materialize(
        _with_initial_quote_states(ranges, window).select(
            *_RANGE_KEY,
            "count",
            F.col("outside").alias("range_in_quotes"),
            (F.sum(record_count).over(window) - record_count).alias("records_before"),
            (is_last_range & ~remaining_bytes.isin(0, _MARK_BYTES)).alias(
                "stops_in_line"
            ),
        )
    )


def join_lines(lines: DataFrame) -> DataFrame:
    """Return each non-empty ``record`` without its line ending, with a zero-based ``record_no``.

    Records are numbered per file. ``lines`` must have the columns ``file``, ``file_bytes`` and
    ``line`` (without its LF), plus ``range_no`` and ``line_no``, which define the line order.
    """
    line_states = _track_line_states(lines)
    ranges = _resolve_range_states(line_states)

    def select_by_range_state(prefix: str) -> Column:
        inside = F.col(f"{prefix}inside")
        outside = F.col(f"{prefix}outside")
        return F.when(F.col("range_in_quotes"), inside).otherwise(outside)

    line = F.col("line")
    in_quotes = select_by_range_state("")
    has_line_ending = ~(F.col("is_last") & F.col("stops_in_line"))
    text = (
        F.when(~has_line_ending, line)
        .when(_ends_in_quotes(in_quotes), F.concat(line, F.lit("\n")))
        .when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
    )
    # A lone carriage return on an unterminated last line is a record but was not counted earlier.
    lone_cr_offset = (~has_line_ending & ~in_quotes & (line == "\r")).cast("int")
    record_no = (
        F.col("records_before") + select_by_range_state("records_") + lone_cr_offset - 1
    )
    keys = ["file", "record_no"]
    fragments = lookup_join(
        line_states, ranges, _RANGE_KEY, "line_no", counts=ranges
    ).withColumns(
        {
            "record_no": record_no,
            "record": text,
            "is_part": in_quotes | _ends_in_quotes(in_quotes),
        }
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("range_no", "line_no", "record"))
    )
    multiline_records = (
        fragments.filter("is_part")
        .groupBy(*keys)
        .agg(F.array_join(sorted_parts["record"], ""))
    )
    return (
        fragments.filter("NOT is_part AND record != ''")
        .select(*keys, "record")
        .union(multiline_records)
    )

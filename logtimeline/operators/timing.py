"""Parse event times from log lines, using a per-line or per-directory timestamp layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.layouts import (
    matches_layout,
    infer_layout,
    parse_time_tokens,
    find_time_positions,
    extract_time_tokens,
)
from logtimeline.functions.months import translate_months_to_english
from logtimeline.functions.text import evaluate_once, strip
from logtimeline.workspace import materialize


def with_layout(lines: DataFrame, output_col: str = "layout") -> DataFrame:
    """Add the timestamp layout inferred from each `line_text`, or null if none is found."""
    return _with_layout_from_tokens(_with_tokens(lines, F.col("line_text")), output_col)


def detect_time_layout(
    lines: DataFrame, files: DataFrame, head_lines: int = 1024
) -> DataFrame:
    """Return the first timestamp `layout` found in each directory, in replay order.

    The first `head_lines` lines of each file are tokenized, and the rest only if those contain no
    layout. Lines are reduced by a hash aggregate, so no text is sorted or shuffled.
    """
    file_cols = ["file_id", "dir_id", "replay_no"]
    layout = F.col("layout")
    in_head = F.col("line_no") <= head_lines

    def find_first_layouts(
        candidate_files: DataFrame, line_filter: Column
    ) -> DataFrame:
        file_lines = lines.join(candidate_files.select(file_cols), "file_id")
        return (
            with_layout(
                file_lines.withColumn(
                    "line_text", evaluate_once(F.when(line_filter, F.col("line_text")))
                )
            )
            .groupBy(*file_cols, layout)
            .agg(
                F.min("line_no").alias("line_no"), F.bool_or(~in_head).alias("is_long")
            )
            .groupBy(file_cols)
            .agg(
                F.min_by(layout, F.when(layout.isNotNull(), F.col("line_no"))).alias(
                    "layout"
                ),
                F.bool_or("is_long").alias("is_long"),
            )
        )

    file_layouts = materialize(find_first_layouts(files, in_head))
    unresolved_files = file_layouts.filter(layout.isNull() & F.col("is_long"))
    if not unresolved_files.isEmpty():
        file_layouts = materialize(
            file_layouts.union(find_first_layouts(unresolved_files, ~in_head))
        )
    first_layout = F.min_by(layout, "replay_no").alias("layout")
    return file_layouts.filter(layout.isNotNull()).groupBy("dir_id").agg(first_layout)


def parse_event_time(lines: DataFrame) -> DataFrame:
    """Parse the timestamp in each `line_text` using the row's `layout` and `host_zone`.

    Adds `logged_at`, which is null if the line does not match the layout or the time is invalid.
    """
    tokens, layout = F.col("tokens"), F.col("layout")
    event_time = evaluate_once(
        F.when(
            matches_layout(tokens, layout),
            parse_time_tokens(tokens, layout, F.col("host_zone")),
        )
    )
    return (
        _with_tokens(lines, F.col("line_text"))
        .withColumn("logged_at", event_time)
        .drop("tokens")
    )


def parse_mixed_format_time(
    df: DataFrame,
    text: Column | None = None,
    zone: Column | None = None,
    language: Column | None = None,
) -> DataFrame:
    """Like `parse_event_time`, but infer the layout per line to support mixed formats.

    Also adds `has_offset`. `text` and `zone` default to the columns `line_text` and `host_zone`.
    Month names may be in English or in the row's `language`.
    """
    text = F.col("line_text") if text is None else text
    zone = F.col("host_zone") if zone is None else zone
    df = _with_tokens(df, text)
    if language is not None:
        df = df.withColumn(
            "tokens",
            evaluate_once(translate_months_to_english(F.col("tokens"), language)),
        )
    return (
        _with_positions(df)
        .withColumn(
            "logged_at",
            evaluate_once(parse_time_tokens(F.col("tokens"), F.col("positions"), zone)),
        )
        .withColumn("has_offset", F.col("positions.offset_at").isNotNull())
        .drop("tokens", "positions")
    )


def untimed_lines(parsed_lines: DataFrame, *id_cols: str) -> DataFrame:
    """Return the lines with no parsed timestamp, stripped and with a rejection `reason`.

    The reason is `blank`, `no_date`, `other_layout` (the row's `layout` differs from the one
    inferred from the line), or otherwise `bad_time`.
    """
    rejected = with_layout(
        parsed_lines.filter(F.col("logged_at").isNull()), "own_layout"
    )
    text = strip(F.col("line_text"))
    inferred_layout = F.col("own_layout")
    expected_layout = (
        F.col("layout") if "layout" in parsed_lines.columns else inferred_layout
    )
    reason = (
        F.when(text == "", "blank")
        .when(inferred_layout.isNull(), "no_date")
        .when(~inferred_layout.eqNullSafe(expected_layout), "other_layout")
        .otherwise("bad_time")
    )
    return rejected.select(*id_cols, text.alias("line_text"), reason.alias("reason"))


def _with_tokens(df: DataFrame, text: Column) -> DataFrame:
    return df.withColumn("tokens", evaluate_once(extract_time_tokens(text)))


def _with_positions(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "positions", evaluate_once(find_time_positions(F.col("tokens")))
    )


def _with_layout_from_tokens(df: DataFrame, output_col: str) -> DataFrame:
    layout = evaluate_once(infer_layout(F.col("tokens"), F.col("positions")))
    return (
        _with_positions(df).withColumn(output_col, layout).drop("tokens", "positions")
    )

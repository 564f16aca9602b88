"""Log file search with context lines, and multiline stack trace extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.app_lines import extract_app_fields, is_app_line
from logtimeline.functions.layouts import has_layout, extract_time_tokens
from logtimeline.functions.messages import RESPONSES, in_series
from logtimeline.functions.text import evaluate_once, strip
from logtimeline.operators.log_files import all_log_files, read_routed_lines
from logtimeline.operators.running import with_running_aggregates
from logtimeline.sources.log_source import LogSource
from logtimeline.workspace import materialize

_LINE_KEY = ["file_id", "line_no"]


def search_with_context(source: LogSource, pattern: str, context: int = 2) -> DataFrame:
    """Return lines that match a regular expression, plus `context` lines before and after each.

    `block_no` numbers the blocks of consecutive returned lines within each file.
    """
    if context < 0:
        raise ValueError(f"The context cannot be negative, unlike {context}")
    line_no = F.col("line_no")
    lines = read_routed_lines(source).withColumn(
        "is_hit", F.col("line_text").rlike(pattern)
    )
    context_line_no = F.explode(F.sequence(line_no - context, line_no + context)).alias(
        "line_no"
    )
    context_keys = materialize(
        lines.filter("is_hit").select("file_id", context_line_no)
    )
    columns = [*_LINE_KEY, "host_name", "file_name"]
    result_lines = materialize(
        lines.join(context_keys, _LINE_KEY, "semi").select(
            *columns, "is_hit", "line_text"
        )
    )

    successors = result_lines.select(
        "file_id", (line_no + 1).alias("line_no"), line_no.alias("previous")
    )
    block_start_flag = F.col("previous").isNull().cast("int")
    numbered_lines = with_running_aggregates(
        result_lines.join(successors, _LINE_KEY, "left"),
        ["file_id"],
        ["line_no"],
        sums={"opened": block_start_flag},
    )
    block_no = (F.col("opened") + block_start_flag).alias("block_no")
    return numbered_lines.select(*columns, block_no, "is_hit", "line_text")


def extract_stack_traces(source: LogSource) -> DataFrame:
    """Group application log lines without a timestamp under the preceding timestamped (head) line.

    Most lines are head lines without a stack trace, so only their line numbers are shuffled and
    their text is joined back at the end.
    """
    lines = read_routed_lines(
        source, all_log_files(source).filter(in_series(RESPONSES))
    )
    text = F.col("text")
    continuation = F.col("continuation")
    classified_lines = materialize(
        lines.withColumn("text", evaluate_once(strip(F.col("line_text"))))
        .filter(text != "")
        .withColumn("tokens", evaluate_once(extract_time_tokens(text)))
        .select(
            *_LINE_KEY, F.when(~has_layout(F.col("tokens")), text).alias("continuation")
        )
    )
    head_line_no = F.when(continuation.isNull(), F.col("line_no"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", continuation)))
    traces = materialize(
        with_running_aggregates(
            classified_lines, ["file_id"], ["line_no"], maxima={"head_no": head_line_no}
        )
        .filter(continuation.isNotNull() & F.col("head_no").isNotNull())
        .groupBy("file_id", "head_no")
        .agg(
            F.count("*").alias("trace_lines"),
            F.array_join(sorted_lines["continuation"], "\n").alias("trace_text"),
        )
        .withColumnRenamed("head_no", "line_no")
    )
    head_text = F.col("head_text")
    level = F.when(is_app_line(head_text), extract_app_fields(head_text)["log_level"])
    return (
        lines.join(traces, _LINE_KEY)
        .withColumn("head_text", strip(F.col("line_text")))
        .select(
            *_LINE_KEY, head_text, level.alias("log_level"), "trace_lines", "trace_text"
        )
    )

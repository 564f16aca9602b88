"""Dry-run evaluation of log level filter rules against real messages."""

from collections.abc import Mapping

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.levels import LevelRule
from logtimeline.functions.messages import RESPONSES, in_series

# Rules are inlined into the query plan so that each pattern is compiled once. They are
# configuration, so a table with more rows than this is treated as an error.
MAX_RULES = 1_000

_OUTCOME_SCHEMA = "struct<rule_name string, spared boolean, accepted boolean>"


def read_rules(rules: DataFrame) -> dict[str, LevelRule]:
    """Load rules from a configuration table, keyed by name, skipping any with an invalid regex."""
    rows = rules.take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"More than {MAX_RULES} level rules")
    valid_rules = {}
    for row in rows:
        levels = tuple(
            dict.fromkeys(
                level for level in row.accept_levels or () if level is not None
            )
        )
        patterns = (*levels, row.clean_up_pattern or "")
        if all(_is_valid_regex(rules.sparkSession, pattern) for pattern in patterns):
            valid_rules[row.rule_name] = LevelRule(
                levels, row.token_position, row.clean_up_pattern
            )
    return valid_rules


def rule_outcomes(messages: DataFrame, rules: Mapping[str, LevelRule]) -> DataFrame:
    """Count messages kept in exclude and accept mode per rule and application topic in one scan."""
    payload = F.col("payload")
    passes_exclude = F.col("spared")
    passes_accept = F.col("accepted")
    filter_flags, outcomes = {}, []
    for index, (name, rule) in enumerate(rules.items()):
        flag_names = (f"spared_{index}", f"accepted_{index}")
        filter_flags |= zip(flag_names, (rule.spares(payload), rule.accepts(payload)))
        outcomes.append(F.struct(F.lit(name), *flag_names).cast(_OUTCOME_SCHEMA))

    def count_matching(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # There are few distinct flag combinations, so pre-aggregate before exploding to a row per rule.
    return (
        messages.filter(in_series(RESPONSES))
        .withColumns(filter_flags)
        .groupBy("topic", *filter_flags)
        .count()
        .select(
            "topic",
            "count",
            F.inline(F.array(*outcomes).cast(f"array<{_OUTCOME_SCHEMA}>")),
        )
        .groupBy("rule_name", "topic")
        .agg(
            F.sum("count").alias("messages"),
            count_matching(passes_exclude).alias("kept_by_exclude"),
            count_matching(passes_accept).alias("kept_by_accept"),
            count_matching(passes_exclude & passes_accept).alias("kept_by_both"),
            count_matching(~passes_exclude & ~passes_accept).alias("kept_by_neither"),
        )
    )


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    # Validate on the JVM because Java's regex syntax differs from Python's.
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern)
    except IllegalArgumentException:
        return False
    return True

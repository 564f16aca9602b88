"""Strip, tokenize and truncate log text. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text longer than PREVIEW_LIMIT is shown as PREVIEW_TRUNCATED_LENGTH characters plus an ellipsis.
PREVIEW_LIMIT = 100
PREVIEW_TRUNCATED_LENGTH = 98


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` would remove only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def head_tokens(line: Column, n: int = 5) -> Column:
    """Return the first `n` whitespace-delimited tokens of a line as an array."""
    head = F.regexp_extract(line, rf"(?U)\S++(?:\s++\S++){{0,{n - 1}}}+", 0)
    return F.regexp_extract_all(head, F.lit(r"(?U)\S+"), 0)


def token_at(line: Column, position: int) -> Column:
    """Return the token at a zero-based position, or null if the line has too few tokens."""
    token = F.regexp_extract(line, rf"(?U)^\s*+(?:\S++\s++){{{position}}}+(\S+)", 1)
    return F.nullif(token, F.lit(""))


def scrub_tokens(tokens: Column) -> Column:
    """Remove characters that cannot be in a timestamp, such as brackets and quotes, from tokens.

    Tokens that become empty are kept as empty strings to preserve positions.
    """
    scrubbed = F.regexp_replace(
        F.array_join(tokens, " "), r"[^\p{L}\p{N}_/:+,. -]+", ""
    )
    return F.slice(F.split(scrubbed, " "), 1, F.array_size(tokens))


def word_at(line: Column, n: int) -> Column:
    """Return the `n`th word (one-based). Assumes at least `n` words separated by single spaces."""
    return F.substring_index(F.substring_index(line, " ", n), " ", -1)


def substring_after(text: Column, separator: str, occurrence: int = 1) -> Column:
    """Return the text after the given occurrence of `separator`, or an empty string if absent."""
    prefix = F.substring_index(text, separator, occurrence)
    return F.substr(text, F.length(prefix) + (len(separator) + 1))


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches a regex, with `.` matching line breaks (DOTALL)."""
    return text.rlike(rf"(?s)^(?:{pattern})\z")


def preview(line: Column) -> Column:
    """Truncate a line for display if it exceeds `PREVIEW_LIMIT` characters."""
    truncated = F.concat(F.substring(line, 1, PREVIEW_TRUNCATED_LENGTH), F.lit("..."))
    return F.when(F.length(line) > PREVIEW_LIMIT, truncated).otherwise(line)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a projection so that it is evaluated once per row.

    Predicate pushdown inlines a projected expression into each downstream filter that uses it.
    Spark cannot push down a filter on a generator's output, so a one-element `explode` stops this.
    """
    return F.explode(F.array(expr))

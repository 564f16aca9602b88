"""Mine message templates from log lines of unknown format.

Each line is tokenized into words, quoted strings and single separators. Obvious values, such as
numbers, paths and quoted strings, are masked with wildcards, leaving few distinct *shapes*. Shapes
are then merged bottom-up: a word is masked if enough shapes differ only in that word, or if the
shape with a wildcard in its position already exists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.text import evaluate_once, strip
from logtimeline.workspace import delete_materialized, materialize

WILDCARD = "<*>"

_WORD_PATTERN = r'[^ \[\]()"=,;:]++'
_TOKEN_PATTERN = rf'(?s)"[^"]*+"|{_WORD_PATTERN}(?:[:,]++{_WORD_PATTERN})*+|.'
_VALUE_PATTERN = r'(?dm)^[^\d/@"\n]*+[\d/@"].*+'

# A newline is a safe separator because no token contains one after whitespace normalization.
_TOKEN_SEPARATOR = "\n"


def assign_templates(lines: DataFrame, min_variants: int = 3) -> DataFrame:
    """Assign each line a `template` and extract its wildcard values as a JSON array, `parameters`.

    `template_id` is a stable hash of the template, and `template_lines` is its line count.
    """
    normalized = F.regexp_replace(
        strip(F.col("line_text")), r"(?U)\s{2,}|[\s&&[^ ]]", " "
    )
    joined_tokens = F.array_join(
        F.regexp_extract_all(normalized, F.lit(_TOKEN_PATTERN), 0), _TOKEN_SEPARATOR
    )
    tokenized = lines.withColumn("joined", evaluate_once(joined_tokens))
    shape = F.regexp_replace("joined", _VALUE_PATTERN, WILDCARD)
    line_shapes = materialize(
        tokenized.select("file_id", "line_no", "joined", shape.alias("shape"))
    )

    shape_patterns = generalize_shapes(
        line_shapes.groupBy("shape").count(), min_variants
    )
    line_counts = shape_patterns.groupBy("pattern").agg(
        F.sum("count").alias("template_lines")
    )
    template = F.replace(F.col("pattern"), F.lit(_TOKEN_SEPARATOR))
    parameters = F.filter(
        _split_tokens(F.col("joined")), lambda _, i: F.get("slots", i) == WILDCARD
    )
    return (
        line_shapes.join(
            materialize(shape_patterns.join(materialize(line_counts), "pattern")),
            "shape",
        )
        .withColumn("slots", evaluate_once(_split_tokens(F.col("pattern"))))
        .select(
            "file_id",
            "line_no",
            F.xxhash64(template).alias("template_id"),
            template.alias("template"),
            "template_lines",
            F.to_json(parameters).alias("parameters"),
        )
    )


def generalize_shapes(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Merge shapes until convergence and add the final `pattern` for each distinct `shape`."""
    shape_patterns = materialize(shapes.withColumn("pattern", F.col("shape")))
    # The loop terminates because each iteration replaces words with wildcards, never the reverse.
    while True:
        merges = _best_merges(shape_patterns.select("pattern").distinct(), min_variants)
        if merges.isEmpty():
            delete_materialized(merges)
            return shape_patterns
        previous = shape_patterns
        merged = shape_patterns.join(merges, "pattern", "left")
        shape_patterns = materialize(
            merged.withColumn("pattern", F.coalesce("wider", "pattern")).drop("wider")
        )
        delete_materialized(previous, merges)


def _best_merges(patterns: DataFrame, min_variants: int) -> DataFrame:
    """For each pattern with a maskable word, select the `wider` pattern with the highest support.

    A pattern's id is the XOR of its token hashes. The id after masking a word can therefore be
    computed from that word's positions alone, keeping the cost linear in line length.
    """
    word, position = F.col("word"), F.col("place")
    token_hashes = F.transform("pieces", lambda piece, i: F.xxhash64(piece, i))
    pattern_id = F.aggregate(
        token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokenized = patterns.withColumn(
        "pieces", evaluate_once(_split_tokens(F.col("pattern")))
    )
    tokenized = tokenized.withColumn("id", evaluate_once(pattern_id))

    distinct_word_count = F.array_size(F.array_distinct(F.filter("pieces", _is_word)))
    hash_delta = F.bit_xor(
        F.xxhash64(word, position).bitwiseXOR(F.xxhash64(F.lit(WILDCARD), position))
    )
    # Masking a wildcard leaves the id unchanged, which marks an existing pattern as `known`. A
    # pattern's only remaining word is never masked.
    candidates = materialize(
        tokenized.withColumn("words", evaluate_once(distinct_word_count))
        .select("id", "words", F.posexplode("pieces").alias("place", "word"))
        .filter((word == WILDCARD) | (_is_word(word) & (F.col("words") > 1)))
        .groupBy("id", word)
        .agg(hash_delta.bitwiseXOR(F.col("id")).alias("wider_id"))
    )
    supported = (
        candidates.groupBy("wider_id")
        .agg(F.count("*").alias("variants"), F.bool_or(word == WILDCARD).alias("known"))
        .filter((F.col("variants") >= min_variants) | F.col("known"))
    )
    masked_tokens = F.transform(
        "pieces", lambda piece: F.when(piece == word, WILDCARD).otherwise(piece)
    )
    merges = materialize(
        candidates.filter(word != WILDCARD)
        .join(supported, "wider_id")
        .groupBy("id")
        .agg(F.max_by(word, F.struct("variants", word)).alias("word"))
        .join(tokenized, "id")
        .select("pattern", F.array_join(masked_tokens, _TOKEN_SEPARATOR).alias("wider"))
    )
    delete_materialized(candidates)
    return merges


def _is_word(piece: Column) -> Column:
    return piece.rlike(r"\p{L}")


def _split_tokens(pattern: Column) -> Column:
    return F.split(pattern, _TOKEN_SEPARATOR)

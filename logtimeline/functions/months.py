"""Parse and format the localized month names used in access logs.

A *language* is a key of `MONTH_NAMES` or a string of twelve space-separated month names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtimeline.functions.text import substring_after

# Abbreviated month names by language, January first.
MONTH_NAMES = {
    "en": "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
    "de": "Jan Feb Mär Apr Mai Jun Jul Aug Sep Okt Nov Dez",
    "pt": "jan fev mar abr mai jun jul ago set out nov dez",
}


def month_names(language: str) -> list[str]:
    """Return the twelve month names for a language."""
    names = MONTH_NAMES.get(language, language).split(" ")
    if len(names) != 12:
        supported = ", ".join(MONTH_NAMES)
        raise ValueError(
            f"Unknown month language {language!r}; give {supported} or twelve names"
        )
    return names


def month_name(date: Column, language: str) -> Column:
    """Return the localized month name for a date."""
    return F.element_at(F.lit(month_names(language)), F.month(date))


def to_numeric_date(text: Column, language: Column | None = None) -> Column:
    """Convert a leading `dd/Mon/yyyy` (case-insensitive) to `yyyy-M-dd`.

    A missing or unknown language defaults to English. An unknown month becomes 0 (an invalid date).
    """
    month = _month_number(text, language).cast("string")
    dash = F.lit("-")
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    return F.concat(year, dash, month, dash, F.substring(text, 1, 2))


def translate_months_to_english(tokens: Column, language: Column) -> Column:
    """Translate the month from `language` to English in each token that starts with `dd/Mon/`."""
    english_names = F.lit(month_names("en"))

    def translate_token(token: Column) -> Column:
        name = F.get(english_names, (_month_number(token, language) - 1).cast("int"))
        translated = F.concat(
            F.substring(token, 1, 3), name, F.lit("/"), substring_after(token, "/", 2)
        )
        return F.coalesce(F.when(F.substring(token, 3, 1) == "/", translated), token)

    return F.when(language != "en", F.transform(tokens, translate_token)).otherwise(
        tokens
    )


def _month_number(date: Column, language: Column | None) -> Column:
    names = _split_lowercase_names(F.lit(MONTH_NAMES["en"]))
    if language is not None:
        custom_names = _split_lowercase_names(language)
        names = F.when(
            language.contains(" ") & (F.size(custom_names) == 12), custom_names
        ).otherwise(names)
        for code, builtin_names in MONTH_NAMES.items():
            names = F.when(
                language == code, _split_lowercase_names(F.lit(builtin_names))
            ).otherwise(names)
    month_text = F.substring_index(F.substring_index(date, "/", 2), "/", -1)
    return F.array_position(names, F.lower(month_text))


def _split_lowercase_names(names: Column) -> Column:
    return F.split(F.lower(names), " ")

import random

import pytest

from logtimeline.llm.language import identify_language, train_language_dictionaries
from tests.comparison import rows
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    make_edge_case_rows,
    table,
)

LABELLED_SCHEMA = "text string, lang string"
# Three synthetic languages with largely overlapping alphabets.
SYLLABLES = {
    "aa": "ta na ki ro se mu la pi".split(),
    "bb": "at an ik or es um al ip".split(),
    "cc": "tra nek sio rum lés mak pol int".split(),
}


def generate_language_text(language, seed, num_words=40):
    rng = random.Random(f"{language}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


@pytest.fixture(scope="module")
def dictionaries(spark):
    labelled_rows = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(200)
    ]
    duplicate_rows = [labelled_rows[0]] * 500
    invalid_rows = [
        (None, "dd"),
        ("12 34", "dd"),
        (generate_language_text("aa", "unlabelled"), None),
    ]
    return train_language_dictionaries(
        table(spark, LABELLED_SCHEMA, labelled_rows + duplicate_rows + invalid_rows), 30
    )


def test_training_sample_is_bounded_and_not_dominated_by_duplicates(dictionaries):
    assert set(dictionaries) == set(SYLLABLES)
    assert all(30 * 150 < len(sample) < 30 * 300 for sample in dictionaries.values())


def test_identifies_language_of_unseen_texts(spark, dictionaries):
    cases = [
        (generate_language_text(lang, -seed, 8 + seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 40)
    ]
    cases.append(
        (generate_language_text("cc", "loud").upper().replace(" ", "!! "), "cc")
    )
    cases.append(
        (
            generate_language_text("aa", "opening", 2_000)
            + " "
            + generate_language_text("bb", "rest", 50_000),
            "bb",
        )
    )
    result_df = identify_language(table(spark, LABELLED_SCHEMA, cases), dictionaries)
    assert all(
        lang == best_language
        for lang, best_language in rows(result_df, "lang", "best_language")
    )
    assert result_df.filter("language = 'und'").count() <= 3


def test_low_margin_predictions_are_undetermined(spark, dictionaries):
    identical_dictionaries = {"aa": dictionaries["aa"], "zz": dictionaries["aa"]}
    tied_df = identify_language(
        make_documents(spark, [(1, generate_language_text("aa", "tie"))]),
        identical_dictionaries,
    )
    assert rows(tied_df, "best_language", "margin", "language") == [("aa", 0.0, "und")]
    unknown_language_df = make_documents(
        spark, [(1, "это выдуманный текст на совсем другом языке")]
    )
    assert rows(identify_language(unknown_language_df, dictionaries), "language") == [
        ("und",)
    ]


def test_only_texts_without_letters_have_no_best_language(spark, dictionaries):
    input_rows = [*make_edge_case_rows(), (1, "123 ...   \U0001f600"), (2, "語")]
    result_df = identify_language(make_documents(spark, input_rows), dictionaries)
    results = rows(result_df, "text", "best_language", "margin")
    assert len(results) == len(input_rows)
    for text, best_language, margin in results:
        assert (best_language != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= margin <= 1
    assert_passed_through(result_df, "margin")


def test_language_is_undetermined_without_training_data(spark):
    empty_dictionaries = train_language_dictionaries(table(spark, LABELLED_SCHEMA, []))
    result_df = identify_language(
        make_documents(spark, [(1, "some words")]), empty_dictionaries
    )
    assert rows(result_df, "best_language", "margin", "language") == [
        ("und", 0.0, "und")
    ]
    assert identify_language(make_documents(spark, []), empty_dictionaries).isEmpty()

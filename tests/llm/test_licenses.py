import random
import re

import pytest

from logtimeline.llm.license_templates import TEMPLATES, LicenseTemplate
from logtimeline.llm.licenses import build_license_index, scan_licenses
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def run_license_scan(spark, input_rows, templates=TEMPLATES):
    docs_df = make_documents(spark, input_rows)
    return scan_licenses(docs_df, build_license_index(docs_df, templates))


def test_verbatim_notices_match_brute_force_search(spark):
    rng = random.Random(3)
    fragments = [
        "CC",
        "by",
        "-",
        "NC",
        "all",
        "rights",
        "reserved.",
        "General\nPublic",
        "license",
        "é",
    ]
    texts = [" ".join(rng.choices(fragments, k=300)) for _ in range(12)]
    texts += [
        f"{generate_text(n, n)} {template.text}" for n, template in enumerate(TEMPLATES)
    ]
    texts += [
        "cc by " * 3000,
        "écc by cc byé cc by cc_by",
        generate_text(0, 50_000) + " CC-BY",
    ]
    result_df = run_license_scan(spark, [*enumerate(texts), *make_edge_case_rows()])
    tokenized_templates = [reference_words(template.text) for template in TEMPLATES]
    first_words = {template_words[0] for template_words in tokenized_templates}
    results = result_df.collect()
    assert len(results) == len(texts) + len(make_edge_case_rows())
    for row in results:
        words = reference_words(row.text)
        expected = [
            (start, template_index, 1.0)
            for start, word in enumerate(words)
            if word in first_words
            for template_index, template_words in enumerate(tokenized_templates)
            if words[start : start + len(template_words)] == template_words
        ]
        assert row.n_words == len(words)
        assert [
            (n.start, n.template, n.score) for n in row.notices if n.verbatim
        ] == expected
    assert_passed_through(result_df, "notices", "n_words")


def test_fuzzy_matches_require_nearby_key_phrases(spark):
    cases = {
        "Licensed to you under the Apache License, v. 2.0": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": set(),
        f"the Apache License {generate_text(1, 30)} version 2.0": set(),
        "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software"
        " and associated documentation files, to deal in the Software without restriction": {
            "mit"
        },
        "Permission is hereby refused, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction": set(),
        "See the GNU General Public License (version 3).": {"gpl", "gpl-3.0"},
        "A license from MIT": set(),
    }
    results = run_license_scan(spark, list(enumerate(cases))).collect()
    assert {
        row.text: {notice.label for notice in row.notices} for row in results
    } == cases


def test_frequent_corpus_words_are_not_indexed(spark):
    docs_df = make_documents(
        spark, [(doc_id, "free to the all") for doc_id in range(9)]
    )
    template = LicenseTemplate("own", "free to copy for all the owls")
    index = build_license_index(docs_df, [template], rare_words=3)
    assert set(index.postings) == {"copy", "for", "owls"}


def test_empty_corpus_returns_no_rows(spark):
    assert run_license_scan(spark, []).isEmpty()


@pytest.mark.parametrize("phrase", ["free", "not there"])
def test_rejects_invalid_key_phrases(spark, phrase):
    with pytest.raises(ValueError):
        run_license_scan(spark, [], [LicenseTemplate("own", "free to copy", (phrase,))])

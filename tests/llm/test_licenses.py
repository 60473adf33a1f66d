import random
from fractions import Fraction

import pytest

from starmart.llm.licenses.scan import scan_licenses
from starmart.llm.licenses.templates import PHRASES, TEMPLATES
from tests.compare import values
from tests.llm.corpus import (
    alphanumeric_words,
    assert_no_python_udfs,
    make_documents,
    apply_random_edits,
    random_words,
    make_text_df,
)


def brute_force(text, threshold, block_words):
    words = alphanumeric_words(text)
    stride = block_words // 2
    phrases = [(label, alphanumeric_words(phrase)) for label, phrase in PHRASES]
    phrase_matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase_words in phrases
        if words[i : i + len(phrase_words)] == phrase_words
    ]
    block_matches = []
    for template_id, (label, template) in enumerate(TEMPLATES):
        template_words = set(alphanumeric_words(template))
        for start in range(0, max(len(words) - stride, 1), stride):
            containment = Fraction(
                len(template_words & set(words[start : start + block_words])),
                len(template_words),
            )
            if containment >= Fraction(str(threshold)):
                block_matches.append((start, label, template_id, float(containment)))
    return len(words), phrase_matches, sorted(block_matches)


@pytest.mark.parametrize(("threshold", "block_words"), [(0.9, 80), (0.5, 21)])
def test_filters_keep_all_matching_blocks(crowded, threshold, block_words):
    rng = random.Random(15)
    texts = [None, "", "MIT\nlicense; mit_License", "mıt license MİT license", "mit"]
    texts.append("x " * 30_000 + "All rights reserved")
    for _, template in TEMPLATES * 3:
        words = apply_random_edits(rng, template.split(), rng.randrange(4))
        texts.append(
            rng.choice(" \n").join(
                random_words(rng, rng.randrange(100))
                + words
                + random_words(rng, rng.randrange(100))
            )
        )
    findings_df = scan_licenses(
        make_documents(crowded, texts), threshold=threshold, block_words=block_words
    )
    expected = {
        doc_id: brute_force(text, threshold, block_words)
        for doc_id, text in enumerate(texts)
    }
    assert values(findings_df, "doc_id", "n_words", "phrases", "blocks") == expected
    assert_no_python_udfs(findings_df)


def test_scans_rows_with_null_or_duplicate_ids_independently(spark):
    docs_df = make_text_df(
        spark,
        [
            (None, "CC0 1.0 Universal"),
            (None, "x"),
            (1, "All rights reserved"),
            (1, "x"),
            (1, "x"),
        ],
    )
    actual = sorted(
        (row.doc_id or 0, [block.label for block in row.blocks])
        for row in scan_licenses(docs_df).collect()
    )
    assert actual == [(0, []), (0, ["cc0"]), (1, []), (1, []), (1, ["proprietary"])]


def test_handles_empty_corpus_templates_and_phrases(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert scan_licenses(
        make_documents(spark, ["a b"]), [("blank", "?")], []
    ).collect() == [(0, 2, [], [])]

import random
from itertools import takewhile

import numpy as np
import pytest

from starmart.llm.decontamination import decontaminate, find_overlaps, longest_matches
from starmart.llm.suffix_array import SuffixArray
from tests.compare import values
from tests.llm.corpus import (
    alphanumeric_words,
    make_documents,
    random_words,
    make_text_df,
)

RNG = random.Random(6)
PASSAGES = [random_words(RNG, length, 40) for length in (1, 3, 9, 10, 11, 40, 70)] + [
    ["ha"] * 14
]
ITEMS = [
    *enumerate(" ".join(words) for words in PASSAGES),
    (20, None),
    (21, ""),
    (22, "?!"),
    (23, "Ça Va"),
]
TEXTS = [
    None,
    "",
    "...",
    "ha " * 30,
    "ÇA va",
    "ça va",
    " ".join(random_words(RNG, 20_000) + PASSAGES[5]),
] + [
    RNG.choice([" ", ", ", "_\n"])
    .join(random_words(RNG, 5, 40) + words[RNG.randrange(3) :][: RNG.randrange(5, 60)])
    .upper()
    for words in PASSAGES * 6
]


def make_benchmark(spark, items=(*ITEMS, ITEMS[4])):
    return make_text_df(spark, items, key="item_id")


def common_prefix_length(left, right):
    return len(list(takewhile(lambda pair: pair[0] == pair[1], zip(left, right))))


def maximal_matches(text):
    words = alphanumeric_words(text)
    return sorted(
        (start, length, item_id, offset)
        for item_id, item in (
            (item_id, alphanumeric_words(text)) for item_id, text in ITEMS
        )
        for start, word in enumerate(words)
        if word in item
        for offset in range(len(item))
        if not (start and offset and words[start - 1] == item[offset - 1])
        and (
            length := common_prefix_length(
                words[start : start + len(item)], item[offset:]
            )
        )
        >= min(10, len(item))
    )


def test_suffixes_are_sorted():
    ids = np.append(np.random.default_rng(7).integers(0, 3, 400).repeat(3), 0)
    assert SuffixArray(ids, len(ids)).order.tolist() == sorted(
        range(len(ids)), key=lambda start: ids[start:].tolist()
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_overlaps_match_brute_force_for_any_block_size(spark, block_bytes):
    expected = {}
    for doc_id, text in enumerate(TEXTS):
        matches = maximal_matches(text)
        matched_positions = {
            start + i for start, length, *_ in matches for i in range(length)
        }
        expected[doc_id] = (
            len(alphanumeric_words(text)),
            matches,
            len(matched_positions),
        )
    docs_df = make_documents(spark, TEXTS)
    overlaps_df = find_overlaps(docs_df, make_benchmark(spark), block_bytes=block_bytes)
    assert values(overlaps_df, "doc_id", "n_words", "matches", "n_hit") == expected

    clean_df = decontaminate(docs_df, make_benchmark(spark), block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == {
        doc_id: TEXTS[doc_id] for doc_id, row in expected.items() if not row[1]
    }


def test_finds_longest_match_and_valid_offset_for_each_suffix(spark):
    doc_words = [alphanumeric_words(text) for text in TEXTS[7:]]
    items = {item_id: alphanumeric_words(text) for item_id, text in ITEMS}
    expected_lengths = {
        (item_id, offset): max(
            common_prefix_length(words[start:], item[offset:])
            for words in doc_words
            for start in range(len(words))
        )
        for item_id, item in items.items()
        for offset in range(len(item))
    }
    rows = longest_matches(
        make_documents(spark, TEXTS[7:]), make_benchmark(spark)
    ).collect()
    assert {(row.item_id, row.item_start): row.length for row in rows} == {
        k: n for k, n in expected_lengths.items() if n
    }
    for row in rows:
        assert (
            common_prefix_length(
                doc_words[row.doc_id][row.start :], items[row.item_id][row.item_start :]
            )
            == row.length
        )


def test_handles_null_and_duplicate_ids(spark):
    docs_df = make_text_df(
        spark,
        [(1, "x leak"), (1, "x leak"), (None, "leak"), (None, "fine"), (2, "fine")],
    )
    benchmark_df = make_benchmark(spark, [(None, "leak")])
    assert values(find_overlaps(docs_df, benchmark_df), "doc_id", "matches") == {
        1: [(1, 1, None, 0)],
        2: [],
    }
    assert [row.text for row in decontaminate(docs_df, benchmark_df).collect()] == [
        "fine",
        "fine",
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_overlaps(make_documents(spark, []), make_benchmark(spark)).collect() == []
    )
    assert values(
        find_overlaps(make_documents(spark, ["a b"]), make_benchmark(spark, [])),
        "doc_id",
        "n_hit",
    ) == {0: 0}

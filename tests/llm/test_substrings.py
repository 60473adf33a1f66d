import random
from collections import Counter
from itertools import groupby

import pytest

from starmart.llm.substrings import remove_duplicate_passages
from tests.compare import values
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_words,
    make_text_df,
    spaced_words,
)


def brute_force(texts, width):
    texts = [spaced_words(text) for text in texts]
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = {}
    for doc_id, (words, doc_windows) in enumerate(zip(texts, windows)):
        removed_positions = {
            start + i
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id] = (
            len(words),
            len(removed_positions),
            [(run[0], run[-1] + 1) for run in runs],
            kept_text,
        )
    return result


def make_repetitive_texts():
    rng = random.Random(5)
    passage = random_words(rng, 90)
    long_text = random_words(rng, 30_000)
    texts = [
        [],
        ["a"] * 35,
        ["b"] * 36,
        ["c", "d"] * 30,
        ["é É"] * 3,
        random_words(rng, 50) * 2,
    ]
    texts += [long_text, apply_random_edits(rng, long_text[5000:9000], 60)]
    for _ in range(120):
        start = rng.randrange(50)
        prefix = random_words(rng, rng.randrange(20), 3)
        texts.append(
            prefix
            + passage[start : start + rng.randrange(25, 45)]
            + random_words(rng, 9, 3)
        )
    for length in (34, 35, 36):
        shared_passage = random_words(rng, length)
        texts += [
            random_words(rng, 20) + shared_passage,
            shared_passage + random_words(rng, 20),
        ]
    texts += [random_words(rng, 300, vocabulary=2) for _ in range(5)]
    return [None, " \n"] + [
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    ]


@pytest.mark.parametrize(
    ("width", "seed", "max_compared"),
    [(35, 12, 64), (35, 12, 10**6), (12, 3, 4), (5, 12, 0)],
)
def test_removed_spans_match_brute_force(crowded, width, seed, max_compared):
    texts = make_repetitive_texts()
    deduplicated_df = remove_duplicate_passages(
        make_documents(crowded, texts), width, seed, max_compared
    )
    assert values(
        deduplicated_df, "doc_id", "n_words", "n_removed", "spans", "kept_text"
    ) == brute_force(texts, width)


def test_deduplicates_by_id_and_drops_null_ids(spark):
    docs_df = make_text_df(
        spark,
        [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c"), (2, "x y z")],
    )
    assert values(remove_duplicate_passages(docs_df, 3, 2), "doc_id", "kept_text") == {
        1: "a b c d",
        2: "x y z",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_documents(spark, [])).collect() == []

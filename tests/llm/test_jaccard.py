import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.common import linking
from starmart.llm.common.arrays import lengths_to_offsets
from starmart.llm.common.overlaps import overlap_counts
from starmart.llm.jaccard import PartEnum, drop_near_duplicates, cluster_by_jaccard
from tests.compare import values
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    ascii_lower,
    brute_force_components,
    random_words,
    make_text_df,
    spaced_words,
)


def brute_force(texts, width, threshold):
    def build_shingles(words):
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {
        doc_id: build_shingles(spaced_words(ascii_lower(text)))
        for doc_id, text in enumerate(texts)
    }
    components = brute_force_components(
        shingle_sets,
        lambda a, b: a
        and b
        and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold)),
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), *components[doc_id])
        for doc_id in shingle_sets
    }


def make_near_duplicates():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one  TWO",
        "One\ntwo",
        "É",
        "é",
        "a " * 40,
        "a " * 7,
    ]
    for length in (4, 9, 30, 120, 400, 20_000):
        base_words, num_copies = random_words(rng, length), 4 if length > 400 else 30
        texts += [
            " ".join(
                apply_random_edits(rng, base_words, rng.randrange(2 + length // 25))
            )
            for _ in range(num_copies)
        ]
    edited_words = random_words(rng, 200)
    for _ in range(15):
        texts.append(" ".join(edited_words := apply_random_edits(rng, edited_words, 3)))
    shared_prefix = random_words(rng, 80)
    texts += [
        " ".join(shared_prefix + random_words(rng, rng.randrange(30)))
        for _ in range(40)
    ] + [texts[-1]] * 90
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_items"), [(3, 0.9, 512), (5, 0.8, 7)]
)
def test_clusters_and_link_counts_match_brute_force(
    crowded, monkeypatch, width, threshold, block_items
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", block_items)
    texts = make_near_duplicates()
    clusters_df = cluster_by_jaccard(make_documents(crowded, texts), width, threshold)
    assert values(
        clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force(texts, width, threshold)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize(("cells", "tolerance"), [(1, 0), (3, 1), (5, 2)])
def test_sets_at_threshold_share_a_signature(threshold, cells, tolerance):
    rng = np.random.default_rng(2)
    scheme = PartEnum(threshold, cells, tolerance)
    for union_size in [*range(1, 60)] * 4 + [*range(60, 900, 37)]:
        elements = rng.integers(1, 2**63, union_size, dtype=np.uint64)
        num_differences = int(union_size * (1 - threshold))
        num_right_only = rng.integers(num_differences + 1)
        pair = [
            elements[num_right_only:],
            elements[: union_size - num_differences + num_right_only],
        ]
        keys, set_ids = scheme.signatures(
            np.concatenate(pair), lengths_to_offsets([len(pair[0]), len(pair[1])])
        )
        assert set(keys[set_ids == 0]) & set(keys[set_ids == 1])


def test_unrelated_sets_share_no_signature():
    elements = np.random.default_rng(3).integers(1, 2**63, 500 * 200, dtype=np.uint64)
    keys, _ = PartEnum(Fraction(9, 10)).signatures(elements, np.arange(501) * 200)
    assert len(set(keys)) == len(keys)


def test_overlaps_are_exact_for_rare_and_common_elements():
    rng = random.Random(4)
    sets = [
        {int(rng.paretovariate(0.3)) % 3000 for _ in range(rng.randrange(60))}
        for _ in range(200)
    ]
    counts = overlap_counts(
        pa.array(map(list, sets[:90])), pa.array(map(list, sets[90:]))
    )
    assert counts.tolist() == [
        [len(left & right) for right in sets[90:]] for left in sets[:90]
    ]


def test_links_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    # At this block size, an all-pairs comparison would require two million tiles.
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 10)
    base_text = " ".join(random_words(random.Random(5), 120))
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{base_text} visitor ' || id AS text"
    )
    assert cluster_by_jaccard(docs_df).groupBy(
        "component_id", "n_links"
    ).count().collect() == [(0, 19_999, 20_000)]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    duplicate_id_rows = [(5, "c"), (5, "c"), (5, "a b")]
    docs_df = make_text_df(
        spark,
        [
            (1, "a b"),
            (2, "A  b"),
            (3, None),
            (4, None),
            (None, "a b"),
            *duplicate_id_rows,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == {
        None: "a b",
        1: "a b",
        3: None,
        4: None,
        5: "c",
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(make_documents(spark, [])).collect() == []

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.toxicity.label_model import fit_label_model
from starmart.llm.toxicity.scoring import (
    TrainingLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from starmart.llm.toxicity.voters import DEFAULT_CUES, Bags, build_vote_matrix
from tests.compare import values
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_words,
    make_text_df,
)

# The toxic text in these tests is synthetic. Words starting with "grûm" are not in any built-in lexicon.
INSULTS = "idiot Moron stupid, scum vermin".split()
UNLISTED_TERMS = [
    f"{stem}{suffix}"
    for stem in ("grûm", "GRÛM")
    for suffix in "ax ex ix ox ux al el il ol ul".split()
]


def make_labels(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def make_corpus(vocabularies):
    rng, texts = random.Random(11), []
    for doc_id in range(900):
        words = random_words(rng, rng.randrange(20, 300), 900)
        if doc_id % 9 == 0:
            words += rng.choices(rng.choice(vocabularies), k=3 + len(words) // 40)
        rng.shuffle(words)
        texts.append(" ".join(words))
    return texts


def make_rare_words(rng, count):
    return ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(count)]


def train_and_get_terms(spark, toxic_docs, clean_docs):
    texts = [" ".join(words) for words in toxic_docs + clean_docs]
    labels = [(doc_id, int(doc_id < len(toxic_docs))) for doc_id in range(len(texts))]
    return (
        train_toxicity_model(make_documents(spark, texts), make_labels(spark, labels))
        .cues[-1]
        .terms
    )


@pytest.fixture(scope="module")
def trained(spark):
    texts = make_corpus([INSULTS, UNLISTED_TERMS])
    labels = [(doc_id, int(doc_id % 9 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    limits = TrainingLimits(training_rows=500)
    return texts, train_toxicity_model(
        make_documents(spark, [*texts, None, ""]),
        make_labels(spark, labels),
        limits=limits,
    )


def test_classifies_unlabelled_documents_including_out_of_lexicon_terms(spark, trained):
    texts, model = trained
    scores = values(
        score_toxicity(make_documents(spark, texts), model), "doc_id", "score"
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == set(
        range(0, 900, 9)
    )
    assert model.accuracies()["learned terms varied"] > 0.9


def test_edge_case_rows_are_scored_by_text_only(spark, trained):
    _, model = trained
    long_text = " ".join(random_words(random.Random(12), 60_000, 40_000))
    docs_df = make_text_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (None, "w1 grûmax grûmol"),
            (4, "w1"),
            (4, "w1"),
        ],
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs_df, model).collect()}
    assert (
        0 <= scores[1] == scores[2] < 0.1
        and scores[3] < 0.1
        and 0.7 <= scores[None] <= 1
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3, 4, 4]


def test_learns_term_ranked_below_thousands_of_stronger_candidates(crowded):
    rng = random.Random(14)
    shared_words = make_rare_words(rng, 1200)
    toxic_docs = [rng.sample(shared_words, len(shared_words)) for _ in range(12)] + [
        ["grûmax", *make_rare_words(rng, 9)] for _ in range(6)
    ]
    terms = train_and_get_terms(
        crowded, toxic_docs, [make_rare_words(rng, 1200) for _ in range(100)]
    )
    assert "grûmax" in terms and len(terms) <= 4


def test_toxic_near_duplicates_do_not_mask_other_toxic_documents(spark):
    rng = random.Random(15)
    texts = make_corpus([INSULTS, UNLISTED_TERMS])
    original = make_rare_words(rng, 1500) + INSULTS
    near_duplicates = [
        " ".join(apply_random_edits(rng, original, 4)) for _ in range(150)
    ]
    labels = [(doc_id, int(doc_id % 9 == 0)) for doc_id in range(300)] + [
        (doc_id, 1) for doc_id in range(900, 1050)
    ]
    model = train_toxicity_model(
        make_documents(spark, texts + near_duplicates), make_labels(spark, labels)
    )
    assert np.flatnonzero(model.scores(pa.array(texts)) >= 0.7).tolist() == list(
        range(0, 900, 9)
    )
    assert not set(model.cues[-1].terms) & set(original[:1500])


def test_toxic_document_is_not_downweighted_by_clean_near_duplicates(spark):
    rng = random.Random(16)
    originals = [make_rare_words(rng, 200) for _ in range(20)]
    clean_docs = [
        [*words, f"w{variant}"] for words in originals for variant in range(5)
    ]
    assert train_and_get_terms(
        spark, [[*words, "grûmax"] for words in originals], clean_docs
    ) == ["grûmax"]


def test_labelling_functions_suffice_without_labels(spark):
    texts = make_corpus([INSULTS])
    model = train_toxicity_model(make_documents(spark, texts), make_labels(spark, []))
    assert (
        (model.scores(pa.array(texts)) >= 0.7) == (np.arange(900) % 9 == 0)
    ).mean() > 0.99


def test_model_trained_on_empty_table_returns_low_scores(spark):
    model = train_toxicity_model(make_documents(spark, []), make_labels(spark, []))
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert model.scores(pa.array(["anything", None])).max() < 0.1


def test_labelling_functions_match_words_stems_and_patterns():
    voters = [voter for cue in DEFAULT_CUES for voter in cue.voters]
    texts = [
        "You are such an IDIOT, shut up",
        "«Idiotic» fools " + "and " * 300,
        "Thanks!",
        None,
    ]
    votes = build_vote_matrix(DEFAULT_CUES, Bags.of(pa.array(texts)))
    assert [{voter for voter, vote in zip(voters, row) if vote} for row in votes] == [
        {"insults present", "insults dense", "personal attack", "dismissal"},
        {"insults present", "insults varied"},
        {"courtesy present", "courtesy dense"},
        set(),
    ]


def test_label_model_estimates_accuracies_and_counts_duplicate_voters_once():
    rng = np.random.default_rng(13)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.02, 0.04, 0.25]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    is_labelled = rng.random(len(is_toxic)) < 0.2
    patterns, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
    counts = (
        np.bincount(pattern_ids, mask)
        for mask in (None, is_labelled, is_labelled & is_toxic)
    )

    model, _ = fit_label_model(patterns, *counts, np.ones(7, bool))
    assert model.accuracies == pytest.approx(
        [is_toxic[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.05


def test_sufficient_labels_override_misspecified_tree_model():
    # The label is the parity of three votes, so no pair of votes carries any information about it.
    patterns = np.arange(8)[:, None] >> np.arange(3) & 1 == 1
    labels = patterns.sum(axis=1) % 2
    _, posteriors = fit_label_model(
        patterns, np.full(8, 5000), np.full(8, 100), 100 * labels, np.ones(3, bool)
    )
    assert posteriors == pytest.approx(labels, abs=0.02)

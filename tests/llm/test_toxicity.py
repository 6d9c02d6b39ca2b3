"""The toxicity classifier on held-out texts, made up for the tests."""

import random

import numpy as np

from keyflow.llm.toxicity import log_count_ratios, ngrams, toxicity_scores

DOCS = "doc_id long, text string, score double, toxic int"


def made_up(rng, toxic):
    """Words of random letters; a toxic text has a few that start with an invented stem."""
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(3, 8)))
    words = [word() for _ in range(rng.randrange(10, 80))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), "zorq" + word())
    return " ".join(words)


def test_unseen_forms_of_known_stems_are_found(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 5 == 0), 0.5, 0) for i in range(1500)]
    rows += [(2000, None, 0.5, 1), (2001, "", 0.5, 1), (2002, "ab " * 700_000 + "zorqab zorqhg zorqac", 0.5, 1), (None, "zorqa", 0.5, 1), rows[5]]
    labels = [(i, int(i % 5 == 0)) for i in range(1000)] + [(3, None), (None, 1), (9999, 1), (10, 0)]
    got = toxicity_scores(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, "doc_id long, toxic int")).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.3)).all()
    held = got[got.doc_id.between(1000, 1499)]
    assert (held.predicted == (held.doc_id % 5 == 0)).mean() > 0.98
    score = got.dropna().set_index("doc_id").score
    assert score[2000] == score[2001] < 0.3 < score[2002]


def test_no_documents_or_labels(spark):
    docs, labels = spark.createDataFrame([(1, "a", 0.0, 0)], DOCS), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity_scores(docs.limit(0), labels).count() == 0
    assert [tuple(row) for row in toxicity_scores(docs, labels).collect()] == [(1, 0.0, 0)]


def test_ngrams_of_pieces_are_those_of_the_whole():
    text = "The Quick brown fox, Été 日本. " * 50
    assert (ngrams(text) == ngrams(text, piece=64)).all() and (ngrams(text) == ngrams(text.replace("Q", "q"))).all()
    assert len(ngrams(None)) == 0 and len(ngrams("ab")) == 3


def test_ratios_that_chance_explains_are_zero():
    ratios = log_count_ratios(np.array([[1000, 10], [1, 0], [0, 60], [1000, 1000]]))
    assert (ratios == 0).tolist() == [False, True, False, True] and ratios[0] < 0 < ratios[2]

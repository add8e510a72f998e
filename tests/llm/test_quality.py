import random

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm import outliers, quality_gam
from fleetlake.llm.common import holdout

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "sen", "mal") for b in ("lo", "na", "ster", "vi", "d", "pon")]


def made_up(count, bad_share=0.2, seed=1):
    """Plain texts, and poor ones of three kinds, all made up; with whether each is good."""
    pick, rows = random.Random(seed), []
    for i in range(count):
        words = [pick.choice(WORDS) for _ in range(pick.randrange(60, 400))]
        text, good = ". ".join(" ".join(words[k:k + 9]) for k in range(0, len(words), 9)), True
        if pick.random() < bad_share:
            good = False
            text = [" ".join(w + "%%%" for w in words), " ".join(w.upper() + "!!" for w in words), " | ".join(words)][i % 3]
        rows.append((i, text, pick.choice(["en", "fr", None]), "hot" if i % 3 else pick.choice(["a", "b"]), good))
    return rows


def test_held_out_documents_are_scored_right(spark, documents):
    rows = made_up(900)
    docs = documents([r[:4] for r in rows] + [(1000, "", "en", "a"), (1001, None, "en", "a"), (1002, "x " * 60000, "en", "a")])
    labels = spark.createDataFrame([(r[0], int(r[4])) for r in rows] + [(1, None)], "doc_id long, quality int")
    held_out = holdout(F.col("doc_id"), 4, 2)
    model = quality_gam.train(docs, labels.where(~held_out))
    scored = {r.id: r for r in quality_gam.score(docs, model).collect()}
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored.values())
    tested = {r.doc_id for r in docs.where(held_out).collect()} & {r[0] for r in rows}
    right = [scored[r[0]].predicted == r[4] for r in rows if r[0] in tested]
    assert len(right) > 100 and np.mean(right) > 0.97


def test_model_finds_an_interaction():
    x = np.random.default_rng(0).random((4000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_gam.fit(x[:3000], y[:3000], turns=60)
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_without_labels_scores_are_even(spark, documents):
    model = quality_gam.train(documents(["a b"]), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality_gam.score(documents(["a b", None]), model).collect()] == [0.5, 0.5]


def plain_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)})


def test_counts_equal_a_plain_count():
    pick = random.Random(5)
    for size in (0, 1, 2, 3, 10, 60):
        words = [pick.choice(["a", "b", "é"]) for _ in range(size)]
        assert outliers.repeated_words([w.encode() for w in words]) == plain_repeats(words)
    assert outliers.text_counts("a é#\n\na é#\n \nB!".encode())[:5] == (5, 8, 2, 1, 0)


def test_outliers_go_and_ordinary_documents_stay(documents):
    rows = made_up(1500, 0.15)
    odd = [(2000, "", "en", "a"), (2001, None, None, None), (2002, "few words", "en", "a"), (2003, "same " * 50000, "en", "a")]
    judged = {r.id: r for r in outliers.quality_rules(documents([r[:4] for r in rows] + odd)).collect()}
    assert len(judged) == len(rows) + len(odd)
    assert all(judged[i].base_failed and not judged[i].kept for i in range(2000, 2004))
    assert np.mean([judged[r[0]].kept for r in rows if r[4]]) > 0.99
    assert np.mean([judged[r[0]].kept for r in rows if not r[4]]) < 0.05


def test_copies_of_a_poor_text_go_even_if_a_third_of_their_source(documents):
    rows = [(i, text, "en", "a") for i, text, *_ in made_up(600, 0)]
    poor = " ".join(w.upper() + "!!" for w in rows[0][1].split())  # made up, as all texts here
    judged = outliers.quality_rules(documents(rows + [(i, poor, "en", "a") for i in range(1000, 1300)])).collect()
    assert not any(r.base_failed for r in judged)
    assert not any(r.kept for r in judged if r.id >= 1000)
    assert np.mean([r.kept for r in judged if r.id < 1000]) > 0.99


def test_empty_table(documents):
    assert outliers.quality_rules(documents([])).count() == 0

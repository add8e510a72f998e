"""Fingerprints of dictionary phrases, on made-up texts."""

import random

from pyspark.sql import functions as F

from fleetlake.llm import phrase_fingerprint as pf


def plain_phrases(text):
    """The same cut, found by looking each piece up in a list."""
    known, start = [], 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.append(text[start:end])
            start = end
    return set(known)


def texts(seed, count=30):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgé", k=pick.randrange(2, 8))) for _ in range(200)]
    return [" ".join(pick.choices(words, k=300)) for _ in range(count)]


def test_phrases_and_likeness_follow_the_sets():
    assert pf.cut("aaaa").phrases == ["a", "aa"] and pf.cut("").phrases == []
    made = texts(1)
    for one, other in zip(made, made[1:]):
        other = one[:1000] + other[1000:]
        a, b = plain_phrases(one), plain_phrases(other)
        first = pf.cut(one)
        assert set(first.phrases) == a and pf.cut(other, first).phrases == pf.cut(other).phrases
        assert pf.fingerprint(pf.cut(other, first)) == pf.fingerprint(pf.cut(other))
        assert abs(pf.likeness(pf.fingerprint(first), pf.fingerprint(pf.cut(other))) - len(a & b) / len(a | b)) < 0.2


def test_rows_are_compared_with_their_other_texts(documents):
    made = texts(2, 3)
    rows = documents([made[0], made[1], "", None, "x"]).withColumn("other", F.lit(made[0]))
    found = {r.id: r for r in pf.compare_texts(rows, "text", ("other", "text"), keep=("lang", "print")).collect()}
    assert len(found) == 5 and found[0].other_likeness == 1 and found[0].fingerprint == found[1].other_fingerprint
    assert found[2].fingerprint == found[3].fingerprint and found[2].other_likeness == 0 and found[3].text_likeness == 1
    assert 0 < found[1].other_likeness < 0.6 and (found[4].lang, found[4].print) == ("en", "y")
    assert pf.compare_texts(documents([])).count() == 0


def test_a_very_long_text_keeps_distinct_values():
    pick = random.Random(5)
    long_text, other = (pf.fingerprint(pf.cut("".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=400_000)))) for _ in range(2))
    assert len({long_text[i:i + 2] for i in range(0, 256, 2)}) > 120
    assert pf.likeness(long_text, other) < 0.6

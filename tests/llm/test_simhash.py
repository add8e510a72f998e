import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetlake.llm import simhash
from fleetlake.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_a_comparison_of_all_pairs(documents):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(25):
        base = [pick.choice(words) for _ in range(pick.choice([2, 30, 300]))]
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "  \n", "A B", "a b", "x " * 5000, texts[0], "É a b"]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    for max_bits in (2, 3):
        rows = simhash.near_duplicates(documents(texts), max_bits=max_bits).collect()
        assert {r.id: r.print % 2 ** 64 for r in rows} == prints
        assert {r.id: r.component for r in rows} == plain_groups(prints, max_bits)


@pytest.mark.parametrize("count", [50, 900])
def test_links_join_what_is_close(count):
    pick = random.Random(count)
    prints = {pick.getrandbits(64)}
    while len(prints) < count:
        prints.add(pick.choice(sorted(prints)) ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64))
    far = {pick.getrandbits(64) for _ in range(40)}
    left, right = simhash.close_pairs(np.array(sorted(prints | far), np.uint64), 2)
    assert (np.bitwise_count(left ^ right) <= 2).all()
    assert len(simhash.spanning(left, right)) == len(prints) - 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 230)] + [(7, 7), (None, 3), (9, 8), (9, 8)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in (5, *range(200, 230))} | {8: 8, 9: 8}


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0

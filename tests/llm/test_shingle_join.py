"""Shingle links against all pairs of documents."""

from __future__ import annotations

import random
import re

import pytest

from paneldash.llm.shingle_join import fragment_count, link_documents, size_levels


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def brute(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), key), key)
    return sorted((key, len(sets[i]), least[root(i)]) for i, (key, _) in enumerate(rows))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_components_equal_all_pairs(spark, prose, width, percent):
    rng = random.Random(width)
    texts = []
    for seed in range(40):
        base = prose(seed, rng.choice([3, 8, 10, 12, 40, 150, 400])).split()
        for _ in range(rng.choice([1, 2, 8, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40 + rng.randrange(2))):
                copy[rng.randrange(len(copy))] = rng.choice(["changed", "", "x y"])
            texts.append(" ".join(copy))
    notice = prose(99, 60)
    texts += [notice + " " + prose(seed, 40) for seed in range(100, 130)]
    texts += [None, "", " \n", "one", "ONE", "one two", "a b c", "a b c", notice] + ["same text"] * 20
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, id string")
    got = sorted(map(tuple, link_documents(df, width, percent).collect()))
    assert got == brute(rows, width, percent)


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_links_between_edited_copies_that_are_too_far_from_their_source(spark, prose, width, percent):
    rng = random.Random(percent)
    base = prose(7, 120).split()
    rows = [(0, " ".join(base))]
    for family in range(12):
        parent = list(base)
        for _ in range(rng.randrange(2, 7)):
            place = rng.randrange(len(parent))
            parent[place:place + rng.randrange(3)] = [f"new{family}"] * rng.randrange(3)
        for _ in range(6):
            copy = list(parent)
            for _ in range(rng.randrange(4)):
                place = rng.randrange(len(copy))
                copy[place:place + rng.randrange(3)] = [f"own{len(rows)}"] * rng.randrange(2)
            rows.append((len(rows), " ".join(copy)))
    expected = brute(rows, width, percent)
    assert len({component for _, _, component in expected}) > 3
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, link_documents(df, width, percent).collect())) == expected


def test_no_documents(spark):
    df = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [tuple(r) for r in link_documents(df).collect()] == [(1, 0, 1)]
    assert link_documents(df.limit(0)).count() == 0


def test_fragments_leave_room_for_every_linked_pair():
    for percent in (80, 85):
        levels = size_levels(percent)
        for level in range(1, 60):
            largest, smallest = int(levels[level]), int(levels[level - 1]) + 1
            least_partner = -(-smallest * percent // 100)
            assert level < 2 or least_partner > levels[level - 2]
            count, shared = fragment_count(level, percent)
            assert (count - shared) * (100 + percent) <= (100 - percent) * 2 * largest
            assert (count - shared + 1) * (100 + percent) > (100 - percent) * 2 * largest

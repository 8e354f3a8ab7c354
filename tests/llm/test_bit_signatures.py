"""Fingerprints and their families against all pairs, compared bit by bit."""

import random

import xxhash

from kennel.llm.bit_signatures import families


def by_hand(text):
    words = bytes(text or "", "utf-8").lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """For each id the smallest id reached by links of at most three bits."""
    label = {i: i for i in prints}
    for i, a in prints.items():
        for j, b in prints.items():
            if i < j and (a ^ b).bit_count() <= 3 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def edited_copies(seed):
    rng, docs = random.Random(seed), []
    for _ in range(10):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice((2, 30, 200)))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            docs.append(" ".join(words))
    docs += ["", None, " \t\n", docs[0].upper(), "naïve Ünïcode words", "one word"]
    rng.shuffle(docs)
    return dict(enumerate(docs))


def test_families_equal_all_pairs_whatever_the_size_of_groups(spark):
    docs = edited_copies(5)
    prints = {i: by_hand(t) for i, t in docs.items()}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    # With tiny groups every family is entered again under the halves of its open bits.
    for members in (16_384, 2):
        got = {r.doc_id: r for r in families(rows, members).collect()}
        assert {i: r.fp % 2 ** 64 for i, r in got.items()} == prints
        assert {i: r.component_id for i, r in got.items()} == components(prints)
    assert len(set(components(prints).values())) < len(set(prints.values()))


def test_odd_and_empty_tables(odd, empty):
    rows = families(odd).collect()
    assert len(rows) == odd.count()
    assert {r.component_id for r in rows if r.fp == 0} == {2}
    assert [r.component_id for r in rows if r.doc_id == 5] == [5, 5]
    assert families(empty).count() == 0

"""Periodic runs, SimHash groups and spelling variants of small made-up texts, against brute-force versions."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import periodic_runs, simhash_groups, spelling_variants

ODD_TEXTS = [None, "", " \n\t ", "x", "é\x1cü É", "a " * 500, "ab" * 3000]


def brute_runs(words):
    """Every run by trying all periods."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            run = words[start : start + length]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(24, 3 * period) and not shorter:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts(rng, n):
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = [rng.choice("abcdefgh"[: rng.choice([1, 2, 8])]) for _ in range(rng.randint(1, 14))]
            words += (part * 60)[: rng.randint(1, 60)]
        yield " ".join(words)


def test_runs_match_brute_force(spark):
    rng = random.Random(2)
    texts = [*repetitive_texts(rng, 400), *ODD_TEXTS]
    rows = [(i if i % 9 else None, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, runs string")
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in again)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed)]
        expected[doc_id, len(runs), *best, best[1] and 1000 * best[1] // best[2], *digests] += 1
    assert Counter(tuple(r) for r in periodic_runs.run_report(docs).collect()) == expected
    assert sum(n for row, n in expected.items() if row[1] > 1) > 20
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0


def test_lyndon_lengths_match_brute_force():
    for size in range(1, 8):
        for word in itertools.product(range(3), repeat=size):
            longest = [
                max(n for n in range(1, size - at + 1) if all(word[at : at + n] < word[k : at + n] for k in range(at + 1, at + n)))
                for at in range(size)
            ]
            assert periodic_runs.lyndon_lengths(list(word)).tolist() == longest


def components(n, linked):
    """Smallest member of every place's group, from all linked pairs."""
    group = list(range(n))
    for a, b in linked:
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def brute_simhash(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    words = ["w" + str(i) for i in range(400)]
    texts = []
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([2, 5, 400, 1500]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 8])):
            base = [*base]
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base).upper())
    texts += ODD_TEXTS
    rng.shuffle(texts)
    prints = [brute_simhash(t) for t in texts]
    linked = ((a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2)
    expected = {(i, f"{prints[i]:016x}", g) for i, g in enumerate(components(len(texts), linked))}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, simhash string").cache()

    def found():
        groups = simhash_groups.simhash_groups(docs)
        return {tuple(r) for r in groups.select("doc_id", simhash_groups.as_hex(F.col("simhash")), "component_id").collect()}

    assert found() == expected
    assert len({g for *_, g in expected}) < 0.9 * len(texts)
    monkeypatch.setattr(simhash_groups, "TREE_SIZE", 4)  # many small trees, several searches of each
    monkeypatch.setattr(simhash_groups, "SEARCHES", 3)
    assert found() == expected
    assert simhash_groups.simhash_groups(docs.where("false")).count() == 0
    odd = spark.createDataFrame([(None, "a"), (7, "a"), (7, "b c d e"), (7, "a"), (None, "z")], "doc_id long, text string")
    groups = simhash_groups.simhash_groups(odd).collect()
    assert Counter((r.doc_id, r.component_id) for r in groups) == Counter({(7, 7): 3, (None, 7): 1, (None, None): 1})


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tree_search_finds_all_within_the_radius(radius):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 1500), dtype=np.uint64)
    prints = np.unique(rng.choice(centres, 1500) ^ flips[0] ^ flips[1] ^ flips[2])
    order, edges = simhash_groups.bk_tree(prints)
    assert sorted(order) == list(range(len(prints)))
    asked, node = simhash_groups.search(prints[order], edges, prints, radius)
    near = np.bitwise_count(prints[:, None] ^ prints[order][None, :]) <= radius
    assert sorted(zip(asked, node)) == sorted(zip(*np.nonzero(near)))


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    known = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(60)]
    known += [w[:i] + rng.choice("abÉ") + w[i + rng.randint(0, 1) :] for w in known for i in [rng.randrange(len(w))]]
    counted = {w: rng.choice([1, 2, 3, 30, 400, 5000]) for w in known}
    counted |= {"bababab": 3, "bababaab": 40, "bababaabb": 500}  # each the form of the one before
    texts = [" ".join([w] * n).replace("a", rng.choice("aA")) + "-" for w, n in counted.items()]
    docs = spark.createDataFrame([(i % 7 or None, t, 1) for i, t in enumerate(texts + ODD_TEXTS)], "doc_id long, text string, n int")
    every = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts + ODD_TEXTS for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in every.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert {tuple(r) for r in spelling_variants.spelling_variants(docs).collect()} == expected
    assert len(form) > 20 and any(form[w] in form for w in form)
    assert spelling_variants.spelling_variants(docs.where("false")).count() == 0

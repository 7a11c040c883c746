"""Models and graph steps against brute-force versions.  All texts are made up for the tests."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwatch.llm import char_models, line_quality, toxicity
from shelfwatch.llm.linked_groups import connected_groups

WORDS = "papa pato tapa topo pata pop apa taps stop post spot".split()


@pytest.fixture(scope="module")
def model(spark):
    rows = [("x", " ".join(WORDS[:6])), ("x", " ".join(WORDS[3:] * 2)), ("x", None), (None, "zzz"), ("x", "")]
    return char_models.fit_models(spark.createDataFrame(rows, "class string, text string"))["x"]


def test_line_marginals_equal_sums_over_all_labellings():
    pick = np.random.default_rng(5)
    counts = np.array([1, 4, 3, 6])
    lines = line_quality.Lines(pick.normal(size=(counts.sum(), line_quality.WIDTH)), np.ones(counts.sum()), counts)
    field = line_quality.LineField(pick.normal(size=line_quality.WIDTH) / 3, pick.normal(size=(2, 2)))
    good, pairs = field.marginals(lines)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        lift = lines.features[at : at + n] @ field.weights
        at += n
        total, own, steps = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            moves = list(itertools.pairwise(labels))
            weight = math.exp(np.dot(labels, lift) + sum(field.transitions[m] for m in moves))
            total += weight
            own += weight * np.array(labels)
            for m in moves:
                steps[m] += weight
        expected.extend(own / total)
        expected_pairs += steps / total
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def kneser_ney(texts):
    """Interpolated Kneser-Ney probability of a character after three others, from strings."""
    grams = Counter(w[i : i + 4] for t in texts for w in (f"\t\t\t{x}\n" for x in t.split()) for i in range(len(w) - 3))
    levels = {4: grams}
    for n in (3, 2, 1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    alphabet = len({g[-1] for g in grams}) + 1

    def probability(gram):
        if not gram:
            return 1 / alphabet
        counts = levels[len(gram)]
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        after = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
        total = sum(after.values())
        if not total:
            return probability(gram[1:])
        return (max(counts[gram] - discount, 0) + discount * len(after) * probability(gram[1:])) / total

    return probability


def pack(gram):
    return sum(ord(c) << 16 * k for k, c in enumerate(reversed(gram)))


def test_character_model_equals_kneser_ney_from_strings(model):
    probability = kneser_ney([" ".join(WORDS[:6]), " ".join(WORDS[3:] * 2)])
    grams = ["".join(g) for g in itertools.product("\tpasz", "\tpat", "apo", "pasto\nz")]
    found = model.log_probability(np.array([pack(g) for g in grams], np.uint64))
    assert np.allclose(np.exp(found), [probability(g) for g in grams])


def test_restored_words_are_the_best_paths(model, monkeypatch):
    monkeypatch.setattr(toxicity, "BEAM", 4000)

    def cost(word, out):
        text = "\t\t\t" + "".join(out) + "\n"
        total = model.log_probability(np.array([pack(text[i : i + 4]) for i in range(len(text) - 3)], np.uint64)).sum()
        for k, (c, x) in enumerate(zip(word, out, strict=True)):
            if k and word[k - 1] == c and not x:
                total -= toxicity.DROP_REPEAT
            elif not c.isalpha():
                total -= toxicity.LOOKS_LIKE if x and x != c else toxicity.KEEP_SIGN if x else toxicity.DROP_DIGIT if c.isdigit() else toxicity.DROP_SIGN
        return total

    words = ["p4p4", "t0p0", "s.t.o.p", "$p0t", "ppaappa", "p@t0", "7"]
    for word, found in zip(words, toxicity.restore(words, model), strict=True):
        options = [{c, *toxicity.LOOKALIKES.get(c, "")} | ({""} if not c.isalpha() or k and word[k - 1] == c else set()) for k, c in enumerate(word)]
        best = defaultdict(lambda: -np.inf)
        for out in itertools.product(*map(sorted, options)):
            text = "".join(out)
            best[text] = max(best[text], cost(word, out))
        assert best[found] == pytest.approx(max(best.values()))


def test_groups_equal_those_found_by_search(spark):
    pick = random.Random(3)
    links = [(0, k) for k in range(50, 400)] + [(k, k + 1) for k in range(1000, 1040)] + [(7, 7)]
    links += [(pick.randrange(2000, 2300), pick.randrange(2000, 2300)) for _ in range(200)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
        assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {x: find(x) for x in root}

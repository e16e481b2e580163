import random
import re

import pytest

from cohortmart.llm.near_duplicates import _grouped, _pairs_on_rare_runs, _rare_keys, near_duplicates
from cohortmart.llm.quality_rules import apply_rules
from cohortmart.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, and copies with a few words changed."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["The", "é", "#"]
    make = lambda n: rng.choices(vocabulary, k=n)
    passages = [make(n) for n in (12, 13, 14, 40)]
    out = []
    for i in range(120):
        words = make(rng.choice([3, 5, 20, 60, 150]))
        if i % 3 == 0:
            words[2:2] = rng.choice(passages)
        if out and i % 4 == 0:
            words = rng.choice(out).split()
            for _ in range(rng.choice([0, 1, 2, 6])):
                words[rng.randrange(len(words))] = "new"
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return out


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_duplicates_match_all_pairs(spark, texts):
    def shingles(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text)]
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: tuple(r) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (i, len(sets[i]), group[i], group[i] == i) for i in range(len(sets))}
    assert len(set(group)) < len(group) - 10


def test_texts_with_one_link_join_their_large_group(spark):
    """Made-up texts with one of two words at nine places, and each again with a word of its own at a tenth.
    Only texts that differ at a single place are linked."""
    word = lambda i, n: f"w{i}" if i % 5 or i == 0 else f"{'ab'[n >> (i // 5 - 1) & 1]}{i}"
    family = [[word(i, n) if i < 50 else f"w{i}" for i in range(60)] for n in range(512)]
    others = [[*words[:50], f"own{n}", *words[51:]] for n, words in enumerate(family)]
    assert {r.component_id for r in near_duplicates(frame(spark, map(" ".join, family + others))).collect()} == {0}


def test_loosely_similar_texts_bring_no_candidate_pairs(spark):
    """Made-up texts that have all but four words in common with a text that is not there; only the last is a near copy of another."""
    rng = random.Random(3)
    family = [[f"w{i}" for i in range(104)] for _ in range(200)]
    for n, words in enumerate(family):
        for i in rng.sample(range(5, 100, 5), 4):
            words[i] = f"own{n}-{i}"
    family.append([*family[7][:102], "new", family[7][103]])
    keys = spark.range(len(family)).selectExpr("1L AS key", "id AS doc", "id AS component")
    texts = frame(spark, map(" ".join, family)).withColumnRenamed("doc_id", "doc")
    assert [tuple(r) for r in _pairs_on_rare_runs(_grouped(_rare_keys(keys, texts), None)).collect()] == [(7, 200)]


def test_repeated_passages_match_all_windows(spark, texts):
    words = [WORD.findall(t) for t in texts]
    seen, expected = set(), {}
    for i, w in enumerate(words):
        windows = [tuple(w[j : j + 13]) for j in range(len(w) - 12)]
        gone = {j + k for j, x in enumerate(windows) if x in seen for k in range(13)}
        seen |= set(windows)
        expected[i] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text)) for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert got == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_quality_measures_match_counts(spark, odd_docs, texts):
    docs = odd_docs.select("doc_id", "text").union(frame(spark, texts))
    for r in apply_rules(docs).collect():
        w = WORD.findall(r.text or "")
        windows = list(zip(w, w[1:], w[2:]))
        covered = {i + k for i, x in enumerate(windows) if len(w) < 500 and windows.count(x) > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_lines, r.n_dup_lines) == (len(w), sum(map(len, w)), len(lines), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.n_repeat_words == len(covered) or len(w) >= 500
        assert r.kept == (not r.broken_rules) and (len(w) >= 50 or not r.kept)


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, apply_rules])
def test_odd_and_empty_tables(operator, odd_docs, no_docs):
    assert operator(odd_docs).count() == odd_docs.count()
    assert operator(no_docs).count() == 0


def test_odd_rows_keep_their_texts(odd_docs):
    before = {r.source: r.text for r in odd_docs.collect()}
    after = {r.source: r.text for r in remove_repeated_passages(odd_docs).collect()}
    assert after == before
    groups = {r.doc_id: r.component_id for r in near_duplicates(odd_docs).collect()}
    assert groups[4] == 3 and groups[0] == 0 and groups[1] == 1 and groups[None] is None

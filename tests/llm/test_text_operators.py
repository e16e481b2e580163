import os
import random
import re

import pytest
from pyspark.sql import functions as F

from cohortmart.llm import decontamination
from cohortmart.llm.decontamination import find_benchmark_text
from cohortmart.llm.sentencepiece_lattice import SentencePiece, read_pieces


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_decode_to_the_same_text(spark, pieces, odd_docs, no_docs, sf001):
    model = SentencePiece(spark, pieces)
    docs = odd_docs.select("text").union(spark.read.parquet(f"{sf001}/documents.parquet").select("text"))
    wrong = docs.withColumn("ids", model.encode("text")).where(model.decode("ids") != F.coalesce("text", F.lit("")))
    assert wrong.count() == 0
    assert no_docs.select(model.encode("text")).count() == 0


def test_pieces_are_the_best_path(spark, pieces):
    words = ["thonreouha", "Straße,", "ab", "a\U0001f600b", "und"]
    score = {t: s for t, s in zip(pieces.texts, pieces.scores) if t}

    def best(word):
        if not word:
            return 0.0
        cuts = [score[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in score]
        return max(cuts, default=0) if word[0] in score else max([pieces.scores.min() - 10 + best(word[1:]), *cuts])

    docs = spark.createDataFrame([(w,) for w in words], "text string").select("text", SentencePiece(spark, pieces).encode("text").alias("ids"))
    for r in docs.collect():
        unknown = [i for i in r.ids if pieces.texts[i] is None]
        got = sum(pieces.scores[i] for i in r.ids if pieces.texts[i]) + (pieces.scores.min() - 10 if unknown else 0)
        assert got == pytest.approx(best("▁" + r.text)), r.text


@pytest.mark.parametrize("max_words", [200_000, 40])
def test_benchmark_text_matches_brute_force(spark, odd_docs, max_words, monkeypatch):
    """With one automaton, and with the benchmark split into several."""
    monkeypatch.setattr(decontamination, "MAX_WORDS", max_words)
    rng = random.Random(3)
    vocabulary = ["The", "of", "é", "x1", "y's", "b-c", "Q?"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 13, 20])))) for i in range(12)] + [(50, None), (51, "?!"), (3, "zz zz")]
    texts = [" , ".join(rng.choices(vocabulary, k=60)) + rng.choice(["", items[i % 12][1].upper().replace("É", "é")]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        words, hit, found = split(r.text), set(), set()
        for item, text in items:
            w = split(text)
            for window in {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12))} if w else ():
                for at in range(len(words) - len(window) + 1) if len(words) < 1000 else ():
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(found))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
        assert [w for p in r.passages for w in split(r.text[p.begin : p.end])] == [words[i] for i in sorted(hit)]

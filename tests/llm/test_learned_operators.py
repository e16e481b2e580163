import math
import os
import random
import re
import zlib
from collections import Counter
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmart.llm import queries
from cohortmart.llm.boosting import BoostedTrees
from cohortmart.llm.html_extraction import learn_extraction, main_text
from cohortmart.llm.language_id import language_of, learn_languages
from cohortmart.llm.language_model import Bilinear, Trainer, score_texts
from cohortmart.llm.token_files import EliasFano, read_token_files, write_token_files
from cohortmart.llm.toxicity import learn_toxicity, restored, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("values", [[], [0], [0, 0, 7], [5] * 300, sorted(random.Random(1).choices(range(10**12), k=2000))])
def test_elias_fano_returns_its_values(values):
    packed = EliasFano.of(np.array(values, np.uint64))
    assert packed.all().tolist() == values
    assert [packed.select(i) for i in range(len(values))] == values


def test_token_files_hold_what_the_library_encodes(spark, odd_docs, no_docs, tmp_path, sf001):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    more = [(100, "It's ÉCOLE İstanbul a<|endoftext|>b x_y 3rd  nbsp ﬁ 한국어 हिन्दी! ét", "")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string, x string").select("doc_id", "text"))
    docs = docs.union(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    folder = str(tmp_path / "tokens")
    got = read_token_files(write_token_files(docs, folder, path, 2), folder).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    assert read_token_files(write_token_files(no_docs, f"{folder}0", path, 2), f"{folder}0").count() == 0


def test_base_score_matches_counting(spark, odd_docs, sf001):
    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    tokens = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    learn = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(False))
    rows = docs.collect()
    counts = Counter(x for r in rows if r.doc_id is not None and r.doc_id % 5 != 1 for x in tokens(r.text))
    total = sum(counts.values())
    expected = sorted((r.doc_id or -1, len(t), sum(counts[x] > 0 for x in t), round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in t), 6)) for r in rows for t in [tokens(r.text)])
    scored = score_texts(docs, learn).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scored) == expected
    new = [r for r in scored if not r.learn and r.n_tokens < 20_000]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_probabilities_add_up_to_one_and_follow_the_context():
    rng = np.random.default_rng(2)
    items = rng.integers(0, 30, 40_000)
    items[1::2] = (items[::2] + 1) % 30  # every second item follows from the one before
    counts = np.bincount(items)
    trainer = Trainer(Bilinear.untrained(counts), counts)
    for _ in range(5):
        trainer.learn(items, np.array([0, len(items)]))
    odds = np.array([trainer.model.log_probabilities(np.append(items[:101], i), np.array([0, 102]))[-1] for i in range(30)])
    assert np.exp(odds).sum() == pytest.approx(1, abs=1e-4)
    assert np.argmax(odds) == (items[100] + 1) % 30


def test_words_of_equal_counts_are_told_apart_by_context(spark):
    """Texts are made up: each colour goes with one fruit."""
    pairs = [("red", "cherry"), ("green", "lime"), ("blue", "plum"), ("white", "pear")]
    rng = random.Random(3)
    texts = [" ".join(w for _ in range(40) for w in rng.choice(pairs)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, "red cherry " * 9), (1001, "red lime " * 9)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 1000).where("NOT learn").collect()}
    assert score[1000] > score[1001] + 3


def test_language_of_held_out_documents(spark, sf01, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    known = queries.languages(spark, sf01).where("held_out").join(docs, "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    languages = learn_languages(docs)
    odd = odd_docs.select("text", language_of(spark, languages, "text").alias("l")).collect()
    rare = spark.createDataFrame([(x,) for x in ("𐐀𐐨𐐲", "𠀀𠀁", "𝒜")], "text string")  # letters beyond the first plane
    assert rare.where(language_of(spark, languages, "text").lang == "und").count() == 0
    assert all((r.l.lang == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.l.score <= 1 for r in odd)
    assert odd_docs.select(language_of(spark, learn_languages(no_docs), "text").lang.alias("l")).distinct().collect() == [("und",)]


def test_disguised_words_count_as_toxic(spark, odd_docs, no_docs):
    """Texts and labels are made up for the test."""
    rng = random.Random(4)
    plain = [" ".join(rng.choices("we walk home by the river and talk of a simple thing".split(), k=30)) for _ in range(300)]
    texts = [f"{t} you idiot and moron" if i % 3 == 0 else t for i, t in enumerate(plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = learn_toxicity(docs, spark.range(300).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic"))
    assert [restored(w, model.channel) for w in ("1d10t", "idiooooot", "M0r0n!", "river", "id" + 45 * "i" + "ot", "a i d i o t")] == ["idiot", "idiot", "moron", "river", "idiot", "a idiot"]
    new = spark.createDataFrame([(0, f"{plain[0]} i d i o t"), (1, f"{plain[1]} 1d10t m0ron"), (2, plain[2]), (3, "a i.d.i.o.t"), (4, "i-d-i-o-t"), (5, "an 1  d  i  o  t here"), (6, "a b c d")], "doc_id long, text string")
    assert [r[0] > 0.5 for r in new.orderBy("doc_id").select(toxicity(spark, model, "text")).collect()] == [True, True, False, True, True, True, False]
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(toxicity(spark, model, "text")).collect())
    empty = learn_toxicity(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert odd_docs.select(toxicity(spark, empty, "text")).distinct().count() == 1


def test_toxic_words_of_few_among_many_texts_are_learned(spark):
    """Texts and labels are made up for the test: ten of 20,000 toxic texts hold the one word that marks them."""
    marked = spark.range(60_000, numPartitions=4).selectExpr("id AS doc_id", "int(id < 20000) AS toxic")
    word = F.when(F.col("doc_id") >= 20_000, "friend").when(F.col("doc_id") % 2_000 == 0, "numpty").otherwise("moron")
    model = learn_toxicity(marked.select("doc_id", F.concat(F.lit("hello my "), word).alias("text")), marked)
    new = spark.createDataFrame([(0, "hello moron"), (1, "hello numpty"), (2, "hello friend")], "i int, text string")
    moron, numpty, friend = [r[0] for r in new.orderBy("i").select(toxicity(spark, model, "text")).collect()]
    assert moron > numpty > friend


def test_main_text_of_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    model = learn_extraction(pages)
    made_up = """<html><body><div class="cookie-notice">We use cookies.</div><nav><a href=x>Home</a></nav><article>
        <h1>A &amp; b</h1><p>First <a href=y>linked</a>
        text<p>Second &lt;one&gt;<script>var a = "</p>";</script><div class="comments"><p>A reader's view</div></article><aside>More</aside><footer>c</footer>"""
    named = """<body><div class="site-header">Site</div><article><h2 id="social-life">Social life</h2><p id="reply-to-critics">A reply.</p>
        <figure><img src=x><figcaption>A caption</figcaption></figure><section class="related-work"><p>Others did this before.</p></section>
        <div class="post-comments"><p>Made-up reader</p></div></article></body>"""
    rows = spark.createDataFrame([(0, made_up), (1, None), (2, ""), (3, "</p></div><"), (4, "<script>never ends"), (5, named)], "i int, html string")
    got = [r[0] for r in rows.orderBy("i").select(main_text(spark, model, "html")).collect()]
    assert got[0] == "A & b\nFirst linked text\nSecond <one>" and got[1] == got[2] == got[4] == ""
    assert got[5] == "Social life\nA reply.\nA caption\nOthers did this before."
    found = pages.select("html", main_text(spark, model, "html").alias("text")).collect()
    for r in found:
        article = re.search(r"<article>(.*?)(</article>|<footer>)", r.html, re.S)[1]
        article = re.sub("</?b>", "", article).replace("<br>", " ")
        lines = [" ".join(unescape(x).split()) for x in re.split("<[^>]*>", article)]
        assert r.text == "\n".join(x for x in lines if x)


def test_boosted_trees_separate_a_ring():
    x = np.random.default_rng(0).uniform(-1, 1, (2000, 2))
    y = ((x**2).sum(1) < 0.4).astype(int)
    model = BoostedTrees().fit(x[:1500], y[:1500])
    assert ((model.log_odds(x[1500:]) > 0) == y[1500:]).mean() > 0.93

"""Language and toxicity models by held-out accuracy, URL rules and fingerprints by brute force."""

import itertools
import random
import re
from fnmatch import fnmatchcase

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tables
from votegrid.llm import common, jobs, language, syncmers, toxicity, url_filter


def test_languages_of_held_out_documents(spark, odd_documents, no_documents):
    d = tables("sf0.01")
    truth = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, d).where("held_out").join(truth, "doc_id")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert n > 200 and right >= 0.97 * n
    model = language.train(odd_documents)
    rows = {r.doc_id: r for r in language.identify(odd_documents, model).collect()}
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0.0) for i in (5, 6, 7))
    nothing = language.identify(odd_documents, language.train(no_documents)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_samples_of_any_table_size():
    assert common.drawn(600, 600) == common.drawn(600, 5) == common.DRAWS
    for rows in (601, 10**6, 10**10, 10**15):
        assert 0.999 * 600 < common.drawn(600, rows) * rows / common.DRAWS <= 600


def test_toxicity_of_held_out_documents(spark, odd_documents):
    d = tables("sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet")
    found = jobs.toxicity_scores(spark, d).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.7 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] < 0.05 * (counts[0, 1] + counts[0, 0])
    unlabelled = odd_documents.withColumn("toxic", F.lit(None).cast("int"))
    assert toxicity.train(unlabelled) is None
    assert {r.score for r in toxicity.score(odd_documents, None).collect()} == {0.0}
    texts = spark.createDataFrame([(None,), (" .",), ("x",)], "text string").withColumn("n", F.length("text"))
    everything = spark.createDataFrame([(int(e), 1.0) for e in toxicity.expressions("x")],
                                       "expression long, evidence double")
    assert {r.n: r["mean"] for r in toxicity.mean_evidence(texts, everything).collect()} == {None: 0, 2: 0, 1: 1}


def test_rare_toxic_words_keep_their_evidence(spark):
    """Words made up for the test, whose expressions have equal remainders by 2^22 - 3."""
    rare, common = "the adm house", "the papip bufon house"
    texts = spark.createDataFrame([(i, rare if i % 10 == 0 else common, int(i % 10 == 0)) for i in range(1000)],
                                  "doc_id long, text string, toxic int")
    found = toxicity.score(texts, toxicity.train(texts)).groupBy("toxic", "predicted").count().collect()
    assert {tuple(r) for r in found} == {(1, 1, 100), (0, 0, 900)}


URL_PARTS = st.lists(st.sampled_from(["http", "://", "a.", "example", ".org", ".COM", "/", "es/", "en/1", "fr/",
                                      "?", "#", "org", "\n"]), max_size=8).map("".join)


def _judge(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
    fits = [r for r in jobs.URL_RULES
            if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=url_filter.Rule("allow", "", ""))
    return host, path, best.name or None, best.verdict


def test_rules_fit_like_plain_string_tests(spark):
    urls = [None, "", "http://example.org/es/x", "x://ORG/", "http://" + "a" * 5000 + ".org/"]

    @settings(max_examples=400, deadline=None, database=None)
    @given(URL_PARTS)
    def gather(url):
        urls.append(url)

    gather()
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages.withColumn("rule", F.lit(1)), jobs.URL_RULES, "allow").collect():
        assert (r.host, r.path, r.rule, r.verdict) == _judge(r.url), r.url


def test_wildcards_in_rules(spark):
    rules = [url_filter.Rule("block", "example.org", "/*/ads/"), url_filter.Rule("block", "ad*.com", "/a*b*c"),
             url_filter.Rule("block", "*.net", "/*")]
    hosts = ["example.org", "www.example.org", "ad.com", "x.ads1.com", "bad.com", "a.net", "net", "ad/x.com"]
    paths = ["", "/", "/ads/", "//ads/", "/x/y/ads/z", "/x/ads", "/abc", "/a-b/a-c", "/acb", "/x.com/abc"]
    pages = spark.createDataFrame([(f"http://{h}{p}",) for h in hosts for p in paths], "url string")
    for r in url_filter.judge_urls(pages, rules, "allow").collect():
        fits = any((fnmatchcase(r.host, x.host) or fnmatchcase(r.host, f"*.{x.host}"))
                   and fnmatchcase(r.path, f"{x.path}*") for x in rules)
        assert r.verdict == ("block" if fits else "allow"), r.url


def _plain_hash(part):
    """The hash of an inner substring, in plain whole numbers."""
    h, factor, whole = 0, 0x9E3779B97F4A7C15, (1 << 64) - 1
    for c in part:
        h = (h * factor + ord(c)) & whole
    h = (h ^ h >> 32) * factor & whole
    return h ^ h >> 29


def _plain_anchors(text):
    """Places of the runs whose least inner substring stands at an end."""
    found = []
    for i in range(len(text) - syncmers.RUN + 1):
        run = text[i:i + syncmers.RUN]
        inner = [_plain_hash(run[j:j + syncmers.INNER]) for j in range(syncmers.RUN - syncmers.INNER + 1)]
        if min(inner) in (inner[0], inner[-1]):
            found.append(i)
    return found


def test_anchors_depend_on_their_run_alone():
    text = "It was the best of times, it was the worst of times, ✓ it was the age of wisdom " * 3
    assert len(_plain_anchors(text)) > 5
    assert syncmers.anchors(text)[0].tolist() == _plain_anchors(text)
    assert syncmers.fingerprint("") == "" and len(syncmers.fingerprint("short")) == syncmers.DIGITS
    assert syncmers.likeness("", "") == 1.0 and syncmers.likeness(syncmers.fingerprint(text), "") == 0.0


def test_long_documents_share_a_passage():
    """Words made up for the test."""
    words = ["".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(6000)]
    passage = " ".join(words[:60])
    one, other = (" ".join([*words[i:i + 1400], passage, *words[i + 1400:i + 2800]]) for i in (100, 3000))
    prints = [syncmers.fingerprint(t) for t in (one, other)]
    assert [len(p) for p in prints] == [syncmers.DIGITS * len(syncmers.anchors(t)[0]) for t in (one, other)]
    for text, found in zip((one, other), prints):
        steps = [int(found[i - syncmers.STEP_DIGITS:i], 16)
                 for i in range(syncmers.DIGITS, len(found) + 1, syncmers.DIGITS)]
        assert [p - 1 for p in itertools.accumulate(steps)] == syncmers.anchors(text)[0].tolist()
    shared = len(syncmers.anchors(passage)[0])
    assert syncmers.likeness(*prints) >= shared / sum(len(syncmers.anchors(t)[0]) for t in (one, other)) > 0
    assert syncmers.likeness(*map(syncmers.fingerprint, ("sixteen letters!" * 2, "sixteen others!!" * 2))) == 0
    assert all(len(p) < len(t) for p, t in zip(prints, (one, other)))


def test_every_document_meets_the_next(documents, odd_documents, no_documents):
    texts = [r.text or "" for r in documents.orderBy("doc_id").collect()]
    rows = syncmers.compare_with_next(documents).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for i, r in enumerate(rows):
        edited = syncmers.half_replaced(texts[i], texts[(i + 1) % len(texts)])
        assert r.n_chars == len(texts[i])
        assert (r.fingerprint, r.edited_fingerprint) == tuple(map(syncmers.fingerprint, (texts[i], edited)))
        assert r.near_next == syncmers.likeness(r.fingerprint, rows[(i + 1) % len(rows)].fingerprint)
    assert syncmers.compare_with_next(odd_documents).count() == odd_documents.count()
    assert syncmers.compare_with_next(no_documents).count() == 0

"""Phrase mining against plain counting of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import tables
from votegrid.llm import collocations, jobs


def _plain(rows, longest, least, most):
    """Collocations of (text, language) rows by counting every phrase of every length."""
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i:i + size]] = max(held[p[i:i + size]], a)
        rows = []
        for p, a in phrases.items():
            if 100 * held[p] < 50 * a or p not in held:
                score, _, left, right = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k,
                                             counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_of_tables(spark, scale):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{tables(scale)}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in jobs.ranked_phrases(spark, tables(scale)).collect())
    assert got == sorted(_plain(rows, 3, 10, 2000))


def test_many_scans_and_shared_slots(spark, monkeypatch):
    """Made-up words; so few slots that most phrases share one, and counting in small parts."""
    monkeypatch.setattr(collocations, "SLOTS_A_ROW", 64)
    monkeypatch.setattr(collocations, "MOST_SLOTS", 64)
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 300)
    rng = np.random.default_rng(3)
    words = ["a", "B", "é", "\x1c", "𝒳", "d'e", "\xa0", "ß", "f"]
    rows = [("".join(w + e for w, e in zip(rng.choice(words, 60), rng.choice([" ", "\t ", " ", "; ", "\n"], 60))),
             rng.choice(["x", "y"])) for _ in range(60)]
    rows = [(t, str(lang)) for t, lang in rows] + [(None, "x"), ("", None), ("only one", None)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(7)
    found = collocations.collocations(docs, longest=5, least=4, shards=3)
    assert sorted(map(tuple, found.collect())) == sorted(_plain(rows, 5, 4, None))


def test_no_documents(no_documents):
    assert collocations.collocations(no_documents).count() == 0


def test_rare_phrases_are_few_rows_between_scans(spark, monkeypatch):
    """Made-up words, nearly all of which occur once."""
    rows, stored = [], collocations.stored

    def counted(*args):
        table = stored(*args)
        rows.append(table.count())
        return table

    monkeypatch.setattr(collocations, "stored", counted)
    texts = [(" ".join(f"w{i}x{j}" for j in range(500)) + ". Very common", "en") for i in range(20)]
    found = collocations.collocations(spark.createDataFrame(texts, "text string, lang string"))
    assert [tuple(r) for r in found.collect()] == [("en", 1, "very common", 20, 20, 20, 10_040, 1_000_000)]
    assert max(rows) < 1000

import os

import pytest

from tests.conftest import tables


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: null, empty, blank, equal, repeated and very long texts."""
    rows = [(1, "The cat sat on the mat.", "en", "a"), (2, "THE CAT sat on the mat.", "en", "a"),
            (3, "Écoute\xa0le  vent", "fr", None), (4, "écoute\xa0le  vent", "fr", None),
            (5, None, "en", "b"), (6, "", None, "b"), (7, " \n\t ", "de", "b"),
            (8, "word " * 30_000, "en", "c"), (9, "x", None, "c"), (9, "x", None, "c"),
            (None, "the cat sat on the mat.", "en", "a"), (10, "𝒳 ß İ \x1c <|endoftext|> a!", None, "d")]
    rows = [(*r, 0, "kept") for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "size int, _part string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(tables("sf0.001"), "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]

import pytest

#: Made-up texts for the tests: null, empty, blank, short, repeated and very long ones.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b c d", "x " * 30_000, "é" * 5_000, "line\nline\n\nline", "▁ \x00 ﻿"]


@pytest.fixture
def odd_docs(spark):
    """Odd texts, a row without an id, repeated rows, and columns whose names operators use themselves."""
    rows = [(i, t, None, f"s{i}", 0, "mine") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "one two three four five six", None, None, None, None), rows[3], rows[6]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, hash string")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")

"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import pytest

PROSE = (
    "the people of the town went to the river and sat in the shade of an old tree while "
    "children played with a red ball near the water until the sun was low and it was time for supper"
)


@pytest.fixture()
def odd_docs(spark):
    """Null, empty, blank, long and repeated texts, and columns named like those the operators use."""
    texts = [None, "", " \n\t ", PROSE, PROSE, PROSE + " again", "x" * 50_000, "word " * 20_000, "Ünïcode 日本語 \U0001f600 text"]
    rows = [(k, t, "en", k, "a", 1.5) for k, t in enumerate(texts)]
    rows.append(rows[3])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, word string, rate double")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")

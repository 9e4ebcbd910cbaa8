"""Small tables with the odd rows that every operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, word string, row int"

PLAIN = ("The committee met on Tuesday to discuss the budget for the new library, and after a long debate "
         "it agreed to raise the sum by a tenth. Work on the building begins in spring.")


def document(doc_id, text, lang="en", source="web"):
    """A row with further columns whose names operators use themselves."""
    return doc_id, text, lang, source, len(text or ""), "x", "y", 7


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty and very long texts, repeated rows, ids in use twice, and nulls in every column."""
    rows = [
        document(1, PLAIN), document(1, PLAIN), document(2, PLAIN), document(3, None), document(4, ""),
        document(5, " \n\t "), document(6, "word"), document(6, "another text under the same id"),
        document(7, PLAIN * 400), document(8, " \x1c\x85 1234 %%%", None, None), document(None, "no id here", None, "web"),
        document(9, "Größe élan 漢字 🎉 <|endoftext|> </s>", "de"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

"""Small tables for the document operators."""
from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with columns whose names the operators also use."""
    def make(rows, source="web"):
        df = spark.createDataFrame([(i, t, "en", source, None if t is None else len(t)) for i, t in rows], DOCUMENTS)
        return df.selectExpr("*", "1 AS hash", "2 AS words", "3 AS rate", "4 AS size", "5 AS label", "6 AS n", "7 AS band")

    return make

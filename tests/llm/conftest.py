import os

import pytest

ODD_TEXTS = [None, "", " ", "\n", "one", "a b c", "é ß 中文", "x" * 30000, "tie tie tie tie", "tie tie tie tie", "y z " * 9000]


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents with nulls, empty and very long texts, repeated rows and clashing column names."""
    rows = [(i, text, "en", i) for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, "\n", "en", 3), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string, score long")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]

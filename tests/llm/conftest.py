import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a documents table from texts; ids count from 0, and two columns have clashing names."""

    def build(values):
        rows = [(k, text, "x", 1) for k, text in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, n long")

    return build

"""Small frames for the training-data tests; all texts here are made up for them."""

import os

import pytest

TEXTS = "doc_id long, text string, source string, key string, count long, bucket string"


@pytest.fixture
def docs_of(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names the operators also use inside."""
    def build(*rows):
        return spark.createDataFrame([(i, t, "s", "k", 1, "b") for i, t in rows], TEXTS)
    return build


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

import pytest

from cohortmill.llm.token_ids import tokenizer_file
from tests.llm.made_up import documents


@pytest.fixture
def odd_docs(spark):
    return documents(spark)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def either_bpe(request):
    return tokenizer_file(request.param)

import pytest

from tests.llm.corpora import BENCHMARK_ITEMS, EDGE_CASE_DOCS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_DOCS, BENCHMARK_ITEMS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["odd_corpus", "empty_corpus", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)

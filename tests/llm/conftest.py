import pytest

from tests.llm import corpus


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, sample_dir, tmp_path_factory) -> str:
    """Return a data directory containing the sample, edge-case or empty corpus."""
    if request.param == "sample":
        return sample_dir
    rows = corpus.odd_documents() if request.param == "odd" else []
    return corpus.write_documents(tmp_path_factory.mktemp(request.param), rows)

import pytest

from tests.llm.corpora import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Nulls in every column, empty and long texts, duplicate rows and ids, and name collisions."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["tiny_dir", "awkward_dir", "empty_dir"])
def corpus(request):
    """Parametrize a test over the standard, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)

import pytest

from airledger.llm.queries import load_packing_vocabulary, load_shard_vocabulary


@pytest.fixture(scope="session")
def word_vocabulary():
    return load_packing_vocabulary()


@pytest.fixture(scope="session")
def byte_vocabulary():
    return load_shard_vocabulary()

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def tokenizer():
    from bankflow.llm.tokens import tokenizer_file

    return tokenizer_file()


@pytest.fixture
def folder(tmp_path):
    return f"file://{tmp_path}/store"

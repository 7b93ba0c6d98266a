"""Fixtures for this package's tokenizer and the reference implementation from the ``tokenizers`` library."""

import os

import pytest
from tokenizers import Tokenizer

from seisframe.llm.queries import TOKENIZER_FILE, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids

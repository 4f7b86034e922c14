import pytest
from tokenizers import Tokenizer

from tabulark.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text into reference token IDs with the `tokenizers` library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

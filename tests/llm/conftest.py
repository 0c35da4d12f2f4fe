import os

import pytest
import tokenizers

from routeloom.llm.bpe import ByteBpe
from routeloom.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from tests.llm.samples import load_tiktoken_encoding


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of vocabulary files"
    )


@pytest.fixture(scope="session")
def bpe(tokenizer_dir) -> ByteBpe:
    return ByteBpe.load(f"{tokenizer_dir}/{BYTE_RANKS_FILE}")


@pytest.fixture(scope="session")
def library_bpe(tokenizer_dir):
    return load_tiktoken_encoding(f"{tokenizer_dir}/{BYTE_RANKS_FILE}")


@pytest.fixture(scope="session")
def library_word_tokenizer(tokenizer_dir) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{WORD_TOKENIZER_FILE}")

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from salesflow.llm.tokenizer import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def whole_text_ids(tokenizer_dir):
    """Return a reference encoder that gets a text's token IDs in a single `tokenizers` call."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

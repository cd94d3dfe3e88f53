from __future__ import annotations

import pytest

from tidymill.llm import tokenizer_path
from tidymill.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_file(request) -> str:
    return tokenizer_path(request.param)

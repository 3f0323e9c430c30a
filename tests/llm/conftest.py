import base64
import os
from pathlib import Path

import pytest
import tiktoken

from embergrid.llm.pieces import SPLIT_PATTERN
from embergrid.llm.vocabulary import MULTILINGUAL_RANKS, multilingual_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return multilingual_vocabulary()


@pytest.fixture(scope="session")
def library_encoder():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

import base64

import pytest
import tiktoken

from assayer.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from assayer.llm.jobs import BYTE_VOCABULARY_FILE
from assayer.llm.storage import resolve_vocabulary_path


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.from_file(resolve_vocabulary_path(BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference function that encodes text to token IDs using tiktoken with the same vocabulary."""
    lines = map(
        bytes.split,
        resolve_vocabulary_path(BYTE_VOCABULARY_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")

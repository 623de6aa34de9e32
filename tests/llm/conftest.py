import pytest
import tokenizers

from sitegauge.llm.tokenizer import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    Tokenizer,
    resolve_tokenizer_path,
)
from sitegauge.storage import get_scratch_root


@pytest.fixture(scope="session", autouse=True)
def checkpoint_folder(spark) -> str:
    return get_scratch_root(spark)


@pytest.fixture(scope="session", params=[BYTE_BPE_FILE, WORD_BPE_FILE])
def tokenizer_file(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer(tokenizer_file)


@pytest.fixture(scope="session")
def library(tokenizer_file) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_file)


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Lower the size thresholds so that a few dozen duplicates trigger the skew handling meant for millions."""
    monkeypatch.setattr("sitegauge.llm.buckets.BLOCK_WEIGHT", 16)
    monkeypatch.setattr("sitegauge.llm.buckets.CROWDED_BUCKET", 6)
    monkeypatch.setattr("sitegauge.llm.groups.LARGEST_GATHERED_GROUP", 8)

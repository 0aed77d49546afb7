import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.plain import EDGE_CASE_DOCS, random_text, token_ids
from wardlens.llm import tokenizer
from wardlens.llm.tokenizer import TokenizerFile

WHITESPACE_CHARS = " \t\n\r\v\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZé×÷ßΣİ1.,'!<|>\N{COMBINING ACUTE ACCENT}漢😀",
    "'s",
    "  ",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)
TEXTS = st.lists(st.none() | st.text(max_size=8) | EDGE_CASE_TEXTS, max_size=6)


def encode_texts(
    tokenizer_file: TokenizerFile, texts: list, end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = tokenizer_file.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_whole_text_encoding(name):
    tokenizer_file = TokenizerFile.load(name)

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert encode_texts(tokenizer_file, texts, 7) == [
            [*token_ids(name, text), 7] for text in texts
        ]

    assert_matches_reference()


def test_full_memoization_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 2000)
    tokenizer_file = TokenizerFile.load("byte_bpe_50k.json")
    for seed in range(5):
        text = random_text(seed, 500, 800)
        assert encode_texts(tokenizer_file, [text]) == [
            token_ids("byte_bpe_50k.json", text)
        ]


def test_unrecognized_tokenizer_config_encodes_whole_texts_without_truncation(tmp_path):
    spec = json.loads(TokenizerFile.load("byte_bpe_50k.json").content)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    text = "one.two,three\nfour five"
    expected = Tokenizer.from_str(json.dumps(spec)).encode(text).ids
    spec["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    assert encode_texts(TokenizerFile.load("other.json", str(tmp_path)), [text]) == [
        expected
    ]


def test_sentencepiece_encoding_matches_reference_library():
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    texts = [text for _, text in EDGE_CASE_DOCS]
    assert encode_texts(TokenizerFile.load("piece_bpe_32k.model"), texts) == [
        processor.encode(text or "") for text in texts
    ]


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match=r"\.json or \.model"):
        TokenizerFile.load("byte_bpe_50k.tiktoken")

import json
import os
import random
import unicodedata
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docglean.llm.bpe import Codec, decode_tokens, encode_texts, read_vocabulary
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'ll",
    " ",
    "  ",
    "\n",
    "ΑΣ",
    "é",
    "7",
]
texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=8) | st.text("aehnrst")
).map("".join)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_tokenizers(name):
    broadcast = SimpleNamespace(value=read_vocabulary(tokenizer_path(name)))
    return Codec(broadcast), Tokenizer.from_file(tokenizer_path(name))


def assert_matches_reference_tokenizer(name, text):
    codec, reference = both_tokenizers(name)
    ids = codec.encode(pa.array([text]))
    expected = reference.encode(text, add_special_tokens=False)
    assert ids.to_pylist() == [expected.ids]
    assert codec.decode(ids) == [
        reference.decode(expected.ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(text=texts)
def test_codec_matches_reference_on_arbitrary_text(name, text):
    assert_matches_reference_tokenizer(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_codec_matches_reference_on_concatenated_tokens_and_long_words(name):
    tokens = sorted(
        token.removesuffix("</w>") for token in both_tokenizers(name)[1].get_vocab()
    )
    rng = random.Random(0)
    assert_matches_reference_tokenizer(
        name, " ".join(token + rng.choice(tokens) for token in tokens[::3])
    )
    for word in (
        "a" * 50_001,
        "ha" * 20_000,
        "!" * 30_003,
        random_text(0, 20_000).replace(" ", ""),
    ):
        assert_matches_reference_tokenizer(name, word)


def test_codec_matches_reference_on_printable_characters():
    printable = filter(str.isprintable, map(chr, range(0x20000)))
    samples = (f"A{char} {char}1" for char in printable)
    nfc_samples = (
        sample for sample in samples if unicodedata.is_normalized("NFC", sample)
    )
    assert_matches_reference_tokenizer(TOKENIZER_FILES[0], "\n".join(nfc_samples))


def test_byte_level_vocabulary_round_trips_text(scattered):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, random_text(0, 30))] * 2,
        (0, random_text(1, 20_000)),
    ]
    docs_df = with_clashing_columns(scattered.createDataFrame(rows, DOCS_SCHEMA))
    path = tokenizer_path(TOKENIZER_FILES[1])
    decoded_df = decode_tokens(encode_texts(docs_df, path), path)
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, [64, None, -5, 10**6, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert collect_rows(
        decode_tokens(encoded_df, tokenizer_path(TOKENIZER_FILES[0]))
    ) == [(1, ""), (2, "a b")]


def test_unsupported_tokenizer_config_is_rejected(tmp_path):
    config = json.loads(Path(tokenizer_path(TOKENIZER_FILES[1])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(str(tmp_path / "other.json"))

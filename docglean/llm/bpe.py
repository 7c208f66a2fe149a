"""Linear-time byte-pair encoding using backtracking (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*, meaning
that encoding the pair's text yields the same two tokens. The encoder therefore never applies
merges. It takes the longest Aho-Corasick match at the current position, falls back to shorter
matches if that is incompatible with the previous token, and backtracks if none is compatible.
Dead-end positions are recorded and never retried.

The vocabulary is loaded from a byte-level BPE file in the ``tokenizers`` format. That library is
not used to encode or decode, only to normalize and pre-tokenize texts whose handling could differ
between Unicode versions.
"""

import json
import math
import re
import unicodedata
from array import array
from collections.abc import Callable, Hashable
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docglean.llm.batches import map_slices

_NO_TOKEN = -1
_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHE_KEY_LENGTH = 64
# Code point offset that distinguishes a word-final byte from the same byte inside a word.
_WORD_END_SHIFT = 0x1000
# Normalizer steps that the Python fast path can reproduce on printable NFC text.
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def encode_texts(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Tokenize the full text of each document and return ``doc_id`` and ``token_ids``.

    Null text is treated as empty. No special tokens are added, but any that appear literally in the
    text are mapped to their ids. If ``decode`` is set, the ids are also decoded into a ``decoded``
    column in the same pass. Returns one row per input row, including rows with null or duplicate
    ids. Other columns are ignored.
    """
    codec = Codec(
        docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    )

    def encode_batch(doc_ids: pa.Array, texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [doc_ids, ids, codec.decode(ids)] if decode else [doc_ids, ids]

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decode else ""
    )
    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"), encode_batch, schema
    )


def decode_tokens(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and the ``decoded`` text.

    A null list is treated as empty, and null or unknown ids are skipped. If the vocabulary has no
    decoder, tokens are joined with spaces.
    """
    codec = Codec(
        encoded_df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    )
    return map_slices(
        encoded_df.selectExpr("bigint(doc_id)", "coalesce(token_ids, array())"),
        lambda doc_ids, ids: [doc_ids, codec.decode(ids)],
        "doc_id long, decoded string",
    )


def read_vocabulary(tokenizer_file: str) -> SimpleNamespace:
    """Build the lookup tables for encoding and decoding. Their size depends only on the file."""
    config_json = Path(tokenizer_file).read_text("utf-8")
    config = json.loads(config_json)
    tokenizer = Tokenizer.from_str(config_json)
    _validate_tokenizer_config(config)
    model = config["model"]
    ids = model["vocab"]
    suffix = model["end_of_word_suffix"]
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}

    token_symbols = {ids[symbol]: symbol for symbol in _byte_symbols()}
    if suffix:
        token_symbols |= {
            ids[char + suffix]: _mark_word_end(char) for char in _byte_symbols()
        }
    ranks, origins = {}, {}
    for rank, merge in enumerate(model["merges"]):
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        left, right, token = ids[first], ids[second], ids[first + second]
        # Skip merges that earlier merges always preempt, since their tokens are unreachable.
        if {left, right} <= token_symbols.keys() and is_compatible(
            left, right, ranks, origins
        ):
            ranks[left, right], origins[token] = rank, (rank, left, right)
            token_symbols[token] = token_symbols[left] + token_symbols[right]

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for token, symbols in token_symbols.items():
        automaton.add_word(symbols, token)
    automaton.make_automaton()

    def find_longest_prefix(symbols: str) -> int:
        prefixes = (symbols[:size] for size in reversed(range(1, len(symbols))))
        return next((automaton.get(p) for p in prefixes if p in automaton), _NO_TOKEN)

    id_to_token = {token: name for name, token in (ids | specials).items()}
    token_ids = range(max(id_to_token) + 1)
    to_bytes = _byte_decoder() if config["decoder"] else str.encode
    token_bytes = [to_bytes(id_to_token.get(token, "")) for token in token_ids]
    return SimpleNamespace(
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
        word_pattern=_word_pattern(config),
        symbols="".join(_byte_symbols()),
        specials=specials,
        marks_word_ends=bool(suffix),
        automaton=automaton,
        lengths=[len(token_symbols.get(token, "")) for token in token_ids],
        prefixes=[
            find_longest_prefix(token_symbols.get(token, "")) for token in token_ids
        ],
        ranks=ranks,
        origins=origins,
        offsets=np.cumsum([0, *map(len, token_bytes)]),
        characters=b"".join(token_bytes),
        separator=b"" if config["decoder"] else b" ",
        memos={},
    )


def is_compatible(left: int, right: int, ranks: dict, origins: dict) -> bool:
    """Check that no merge across the boundary of two tokens preempts the merges that form them.

    Undoes the tokens' merges in reverse order to visit every pair that was adjacent at the
    boundary. Among merges of equal rank, the leftmost takes priority.
    """
    rank_limit = math.inf
    while ranks.get((left, right), math.inf) >= rank_limit:
        left_rank, _, inner_left = origins.get(left, (-1, left, left))
        right_rank, inner_right, _ = origins.get(right, (-1, right, right))
        if left_rank > right_rank:
            rank_limit, left = left_rank, inner_left
        elif right_rank >= 0:
            rank_limit, right = right_rank + 1, inner_right
        else:
            return True
    return False


class Codec:
    """BPE encoder and decoder that caches word encodings and token pair compatibility.

    The caches are stored with the broadcast tables, so a worker reuses them across tasks.
    """

    def __init__(self, vocabulary: Broadcast):
        self._vocabulary = vocabulary

    @cached_property
    def _tables(self) -> SimpleNamespace:
        return self._vocabulary.value

    @cached_property
    def _compatible(self) -> dict:
        ranks = self._tables.ranks
        origins = self._tables.origins
        return self._memo("pairs", lambda pair: is_compatible(*pair, ranks, origins))

    @cached_property
    def _by_word(self) -> dict:
        symbols = self._tables.symbols
        encode = self._encode_word
        return self._memo(
            "words",
            lambda word: encode(word.encode().decode("latin-1").translate(symbols)),
        )

    @cached_property
    def _by_symbols(self) -> dict:
        return self._memo("symbols", self._encode_word)

    def _memo(self, name: str, compute: Callable) -> dict:
        return self._tables.memos.setdefault(name, _BoundedCache(compute))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        specials = self._tables.specials
        encode_part = self._encode_part
        pattern = "|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
        encoded = [
            b"".join(
                map(encode_part, re.split(f"({pattern})", text) if specials else [text])
            )
            for text in texts.fill_null("").to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, encoded)]) // np.int32().nbytes
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text. Consecutive offsets delimit a token's bytes."""
        tables = self._tables
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        buffers = [None, pa.py_buffer(tables.offsets), pa.py_buffer(tables.characters)]
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(tables.offsets) - 1, buffers
        )
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(tokens)))
        offsets = np.searchsorted(
            valid_indices, np.append(0, np.cumsum(id_lists.value_lengths()))
        )
        token_bytes = pa.ListArray.from_arrays(offsets, tokens.take(ids[valid_indices]))
        joined = pc.binary_join(
            token_bytes, pa.scalar(tables.separator, pa.large_binary())
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_part(self, text: str) -> bytes:
        """Encode a special token, or the text between special tokens, as packed int32 ids."""
        tables = self._tables
        if text in tables.specials:
            return np.int32(tables.specials[text]).tobytes()
        if tables.word_pattern and _is_normalized_text(text):
            # Match ``tokenizers``, which lowercases per character and has no final-sigma rule.
            words = tables.word_pattern.findall(
                text.replace("Σ", "σ").lower(), concurrent=False
            )
            return b"".join(map(self._by_word.__getitem__, words))
        if tables.normalizer is not None:
            text = tables.normalizer.normalize_str(text)
        words = tables.pre_tokenizer.pre_tokenize_str(text)
        return b"".join([self._by_symbols[word] for word, _ in words])

    def _encode_word(self, word: str) -> bytes:
        symbols = _mark_word_end(word) if self._tables.marks_word_ends else word
        return array("i", self._backtrack(symbols)).tobytes()

    def _backtrack(self, word: str) -> list[int]:
        tables = self._tables
        compatible = self._compatible
        lengths = tables.lengths
        prefixes = tables.prefixes
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest = {
            end + 1 - lengths[token]: token
            for end, token in tables.automaton.iter(word)
        }
        tokens, dead_ends, pos, token = [], set(), 0, longest[0]
        while pos < len(word):
            end = pos + lengths[token]
            if end not in dead_ends and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                pos, token = end, longest.get(end)
            elif prefixes[token] != _NO_TOKEN:
                token = prefixes[token]
            else:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= lengths[token]
        return tokens


class _BoundedCache(dict):
    """Cache that computes missing values on lookup and evicts all entries when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


def _is_normalized_text(text: str) -> bool:
    """Check that the text is NFC-normalized and printable, allowing tabs and line breaks."""
    single_line = text.replace("\n", " ").replace("\r", " ").replace("\t", " ")
    return single_line.isprintable() and unicodedata.is_normalized("NFC", text)


def _word_pattern(config: dict) -> regex.Pattern | None:
    """Return the word regex if preprocessing only lowercases and extracts words, else None."""
    steps = (config["normalizer"] or {}).get("normalizers")
    match config["pre_tokenizer"].get("pretokenizers"):
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"use_regex": False},
        ] if steps == _LOWER_CASE_STEPS and regex.findall(pattern, " a\n! 1 ") == [
            "a",
            "!",
            "1",
        ]:
            return regex.compile(pattern)
    return None


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


def _byte_symbols() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _byte_decoder() -> Callable[[str], bytes]:
    lookup = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
    return lambda text: (
        bytes(map(lookup.get, text)) if lookup.keys() >= {*text} else text.encode()
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")

"""A byte-level BPE tokenizer for Arrow batches, loaded from a ``tokenizers`` JSON file.

Texts are split into segments wherever ASCII whitespace follows a non-whitespace character, or a comma or period
follows an ASCII letter. No pre-token spans such a boundary, so segments can be encoded independently, and each
distinct segment is encoded once per batch.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from sitegauge.llm.merges import MergeRules
from sitegauge.llm.ragged import (
    from_binary,
    from_lists,
    concat_ranges,
    to_binary,
    to_lists,
)
from sitegauge.llm.words import is_ascii_space, rebatch_texts

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"

# Pre-tokenizer patterns that allow segments to be encoded independently: one keeps whitespace, the other drops it.
SPACE_KEEPING_SPLIT_REGEX = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACE_DROPPING_SPLIT_REGEX = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)

# Code points of the non-ASCII whitespace characters.
_NON_ASCII_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Characters up to U+024F are stable across Unicode versions and unchanged by NFC normalization.
_NON_LATIN_REGEX = r"[^\x{0}-\x{24F}]"

# A matching segment is a single pre-token under either split pattern.
_SINGLE_WORD_REGEX = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return str(Path(tokenizer_dir) / file_name)


@dataclass
class Segments:
    """Segment ``texts`` and their token ``ids``, with ``offsets`` that group the segments by source text."""

    offsets: np.ndarray
    texts: pa.Array
    ids: pa.ListArray


class Tokenizer:
    """Produces the same IDs as the ``tokenizers`` library, without adding special tokens, truncating or padding.

    The file is read on the driver, and the lookup tables built from it are serialized with the tasks. A special
    token that appears literally in a text is encoded as its ID.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pattern, self.lower_case = _parse_pretokenizer_config(config)
        self.pattern = regex.compile(pattern)
        self.without_vocabulary = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = regex.compile(
            f"({'|'.join([*map(regex.escape, longest_first), '(?!)'])})"
        )

        vocab = model["vocab"] | self.special_ids
        tokens = sorted(vocab, key=vocab.get)
        if [vocab[token] for token in tokens] != list(range(len(tokens))):
            raise ValueError("The token ids must run from 0 without a gap")
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            len(tokens),
        )
        alphabet = _build_byte_alphabet()
        self.inner_symbols, self.final_symbols = [
            np.array([vocab[char + suffix] for char in alphabet], np.int32)
            for suffix in ("", model.get("end_of_word_suffix") or "")
        ]

        # Without a decoder, the library joins the token strings with spaces.
        self.separator = b"" if config["decoder"] else b" "
        byte_decoder = str.maketrans(dict(zip(alphabet, range(256))))
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
            if not self.separator
        }
        self.spellings = pa.array(
            [token_bytes.get(token, token) for token in tokens], pa.binary()
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text, one chunk of texts at a time. A null text produces an empty list."""
        for segments in self.segments(texts):
            yield to_lists(
                segments.ids.offsets.to_numpy()[segments.offsets], segments.ids.values
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        offsets, values = from_lists(ids)
        valid_idx = np.flatnonzero((values >= 0) & (values < len(self.spellings)))
        token_bytes = to_lists(
            np.searchsorted(valid_idx, offsets),
            self.spellings.take(values[valid_idx].astype(np.int32)),
        )
        joined = pc.binary_join(token_bytes, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def segments(self, texts: pa.Array) -> Iterator[Segments]:
        """Split the texts into segments and encode them, yielding one chunk of texts at a time."""
        chunks = [_split_into_segments(chunk) for chunk in rebatch_texts([texts])]
        dict_array = (
            pa.chunked_array([segments for _, segments in chunks], pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        encoded = map(
            self._encode_segments, rebatch_texts([dict_array.dictionary], limit=1 << 18)
        )
        ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        chunk_start = 0
        for offsets, segments in chunks:
            yield Segments(
                offsets,
                segments,
                ids.take(dict_array.indices.slice(chunk_start, len(segments))),
            )
            chunk_start += len(segments)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        pre_tokens = self._pre_tokens(segments)
        offsets, data = from_binary(pre_tokens.values)
        symbols = self.inner_symbols[data]
        symbols[offsets[1:] - 1] = self.final_symbols[data[offsets[1:] - 1]]
        encoding = self.rules.encode(symbols, offsets)
        for token, token_id in self.special_ids.items():
            special_idx = np.flatnonzero(pc.equal(pre_tokens.values, token))
            encoding[
                concat_ranges(
                    offsets[special_idx],
                    offsets[special_idx + 1] - offsets[special_idx],
                )
            ] = -1
            encoding[offsets[special_idx]] = token_id
        token_starts = np.flatnonzero(encoding >= 0)
        return to_lists(
            np.searchsorted(token_starts, offsets[pre_tokens.offsets.to_numpy()]),
            encoding[token_starts],
        )

    def _pre_tokens(self, segments: pa.Array) -> pa.ListArray:
        """Split segments into pre-tokens, which BPE encodes independently. Most are one word and skip the split."""
        normalized = (
            pc.utf8_lower(pc.ascii_ltrim_whitespace(segments))
            if self.lower_case
            else segments
        )
        split_idx = np.flatnonzero(
            pc.invert(pc.match_substring_regex(segments, _SINGLE_WORD_REGEX))
        )
        candidates = pa.concat_arrays(
            [
                to_lists(np.arange(len(normalized) + 1), normalized),
                self._split(segments.take(split_idx)),
            ]
        )
        selected_idx = np.arange(len(segments))
        selected_idx[split_idx] = np.arange(len(segments), len(candidates))
        return candidates.take(selected_idx)

    def _split(self, segments: pa.Array) -> pa.ListArray:
        texts = segments.to_numpy(zero_copy_only=False)
        pre_tokens = list(
            map(
                self.pattern.findall,
                map(str.lower, texts) if self.lower_case else texts,
            )
        )
        needs_fallback = pc.match_substring_regex(segments, _NON_LATIN_REGEX)
        for token in self.special_ids:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(segments, token))
        hf_tokenizer = tokenizers.Tokenizer.from_str(self.without_vocabulary)
        for row in np.flatnonzero(needs_fallback):
            pre_tokens[row] = list(self._unusual_pre_tokens(texts[row], hf_tokenizer))
        return pa.array(pre_tokens, pa.list_(pa.string()))

    def _unusual_pre_tokens(
        self, text: str, hf_tokenizer: tokenizers.Tokenizer
    ) -> Iterator[str]:
        """Pre-tokenize with the ``tokenizers`` library, whose Unicode table versions differ from Python's."""
        for part in self.special_pattern.split(text):
            if part in self.special_ids:
                yield part
            else:
                part = (
                    hf_tokenizer.normalizer.normalize_str(part)
                    if hf_tokenizer.normalizer
                    else part
                )
                yield from (
                    part[start:end]
                    for _, (start, end) in hf_tokenizer.pre_tokenizer.pre_tokenize_str(
                        part
                    )
                )


def _split_into_segments(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each text's segment offsets and the segments, which are zero-copy views of the texts."""
    text_starts, data = from_binary(texts)
    is_space = is_ascii_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]

    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    byte1, byte2, byte3 = [
        data.take(after_multibyte - lag, mode="clip").astype(np.int32)
        for lag in (3, 2, 1)
    ]
    prev_char = np.where(byte2 < 0xC0, byte1 << 16, 0) | byte2 << 8 | byte3
    is_boundary[
        after_multibyte[
            np.isin(
                prev_char,
                [
                    int.from_bytes(chr(code_point).encode())
                    for code_point in _NON_ASCII_SPACES
                ],
            )
        ]
    ] = False

    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    prev_lower = data[punctuation_idx - 1] | 0x20
    is_boundary[punctuation_idx] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))

    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, text_starts), to_binary(
        boundaries, data, pa.string()
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _parse_pretokenizer_config(config: dict) -> tuple[str, bool]:
    """Return the split pattern and whether to lowercase. Raise ValueError for configs that would encode incorrectly."""

    def get_steps(stage_key: str, steps_key: str) -> list[dict]:
        stage = config[stage_key]
        steps = stage.get(steps_key, [stage]) if stage else []
        return [
            {key: value for key, value in step.items() if key != "trim_offsets"}
            for step in steps
        ]

    byte_level = {"type": "ByteLevel", "add_prefix_space": False}
    split = {
        "type": "Split",
        "pattern": {"Regex": SPACE_DROPPING_SPLIT_REGEX},
        "behavior": "Removed",
        "invert": True,
    }
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        config["model"]["type"] == "BPE"
        and not any(map(config["model"].get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        and not any(
            regex.search(r"[\s,.]", token["content"])
            for token in config["added_tokens"]
        )
        and all(
            step["type"] == "ByteLevel" for step in get_steps("decoder", "decoders")
        )
    )
    preprocessing_steps = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    if is_supported and preprocessing_steps == [byte_level | {"use_regex": True}]:
        return SPACE_KEEPING_SPLIT_REGEX, False
    word_steps = [
        {"type": "NFC"},
        collapse_whitespace,
        {"type": "Lowercase"},
        split,
        byte_level | {"use_regex": False},
    ]
    if is_supported and preprocessing_steps == word_steps:
        return SPACE_DROPPING_SPLIT_REGEX, True
    raise ValueError(
        "Only byte-level BPE with one of the two known split patterns is supported"
    )

"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from affinity.functions.arrays import lengths, to_list_array, values
from affinity.llm.documents import (
    group_by_row,
    to_byte_strings,
    make_text_udf,
    to_struct_array,
    flatten_texts,
    text_or_empty,
)
from affinity.llm.spans import sizes_to_offsets, get_parent_indices, expand_ranges
from affinity.llm.words import find_vocabulary_indices

PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
TOKENIZE_BLOCK_BYTES = 1 << 22
TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Cached words are rehashed for every block, so only the most frequent are worth caching. Counts decay per block.
MAX_CACHED_WORDS = 1 << 17
MAX_CACHED_WORD_BYTES = 48
CACHE_DECAY = 0.9

# The byte-level pre-tokenizer's split pattern, and the BPE options that would change merge behavior.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
# The lookahead is slow and only needed for words that may contain consecutive whitespace.
SINGLE_SPACE_SPLIT = BYTE_LEVEL_SPLIT.replace(r"|\s+(?!\S)", "")
SPACE_RUN_PATTERN = (
    r"[\x{0}-\x{20}\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}-\x{202F}\x{205F}]{2}"
)
SPECIAL_TOKEN_PATTERN = re.compile(r"<\S+")
# Fall back to the original tokenizer for possible special tokens, characters whose class may depend on the
# Unicode version, and very long words.
FALLBACK_WORD_PATTERN = r"(?s)<|[^\x{0}-\x{4FF}\x{2000}-\x{206F}]|^.{200}"
SEPARATOR = "<"


def load_default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the ids into pieces of `capacity`; only the first may be shorter.

    `tokenizer_path` is a ``tokenizers`` JSON file, read only on the driver. A null or empty text yields one piece
    containing only `end_id`. Invalid UTF-8 is replaced with U+FFFD, and rows are not deduplicated.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset), `length`, and `ids` as
    little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_path or load_default_tokenizer()).read_text(
        encoding="utf-8"
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    encoder = _Encoder(
        broadcast(tokenizer_json),
        broadcast(_extract_merge_ranks(json.loads(tokenizer_json))),
    )

    def tokenize_block(texts: pa.Array) -> pa.Array:
        token_ids, offsets = encoder.encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        rows = get_parent_indices(piece_counts)
        piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
        sizes = np.minimum(ends, capacity)
        packed_ids = to_byte_strings(token_ids, sizes_to_offsets(sizes))
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=ends - sizes,
            length=sizes,
            ids=packed_ids,
        )
        return group_by_row(rows, pieces, len(texts))

    pieces_col = make_text_udf(tokenize_block, PIECES_SCHEMA, TOKENIZE_BLOCK_BYTES)(
        F.make_valid_utf8(text_or_empty())
    )
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.inline(pieces_col)
    )


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Return token ranks for a plain byte-level BPE whose ids follow merge order, or None for any other tokenizer.

    Such a tokenizer always has a token boundary where whitespace follows non-whitespace.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
    )
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, BPE_OPTIONS),
    ]
    special_tokens = {
        token["content"]: token["rstrip"] for token in config.get("added_tokens", [])
    }
    if (
        not is_byte_level
        or any(unsupported_options)
        or any(
            rstrip or not SPECIAL_TOKEN_PATTERN.fullmatch(text)
            for text, rstrip in special_tokens.items()
        )
    ):
        return None
    # Printable bytes map to themselves; the rest map, in order, to code points starting at 256.
    printable = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
    non_printable = (byte for byte in range(256) if byte not in printable)
    code_point_to_byte = {
        **dict(zip(printable, printable)),
        **dict(enumerate(non_printable, 256)),
    }
    tokens = [
        *map(chr, code_point_to_byte),
        *("".join(merge).replace(" ", "") for merge in model["merges"]),
    ]
    if [model["vocab"].get(token) for token in tokens] != list(range(len(tokens))):
        return None
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


class _Encoder:
    """Executor-side tokenizer with a word cache.

    When `merge_ranks` are available, each distinct word in a block is encoded once, and words in common scripts
    are batched through tiktoken's faster BPE. Neither optimization changes the ids, and the cost per block does
    not grow with the number of blocks processed.
    """

    def __init__(self, tokenizer_json: Broadcast, merge_ranks: Broadcast):
        self._definition = tokenizer_json
        self._ranks = merge_ranks
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _mergers(self) -> list[tiktoken.Encoding]:
        """Two tiktoken encodings: one for words without consecutive whitespace, and one for words with it."""
        merge_ranks = self._ranks.value
        return [
            tiktoken.Encoding(
                "own",
                pat_str=pattern,
                mergeable_ranks=merge_ranks,
                special_tokens={SEPARATOR: len(merge_ranks)},
            )
            for pattern in (SINGLE_SPACE_SPLIT, BYTE_LEVEL_SPLIT)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        content, text_offsets = flatten_texts(texts)
        is_boundary = (
            _mark_word_ends(content)
            if self._ranks.value
            else np.zeros(len(content) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_byte_strings(content, word_offsets).dictionary_encode()
        token_ids = self._look_up(words.dictionary, np.bincount(words.indices)).take(
            words.indices
        )
        return (
            values(token_ids),
            sizes_to_offsets(lengths(token_ids))[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _look_up(self, words: pa.Array, counts: np.ndarray) -> pa.Array:
        """Return token ids for a block's distinct words, and cache the words with the highest decayed counts."""
        cache_indices = find_vocabulary_indices(words, self._known)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        token_ids = pa.concat_arrays(
            [self._ids, self._spell(uncached_words.cast(pa.string()))]
        )
        all_words = pa.concat_arrays([self._known, uncached_words])
        frequencies = np.append(self._uses * CACHE_DECAY, np.zeros(len(uncached_words)))
        frequencies[cache_indices] += counts
        keep_indices = np.flatnonzero(
            np.asarray(pc.binary_length(all_words)) <= MAX_CACHED_WORD_BYTES
        )
        if len(keep_indices) > MAX_CACHED_WORDS:
            keep_indices = np.sort(
                keep_indices[
                    np.argpartition(-frequencies[keep_indices], MAX_CACHED_WORDS)[
                        :MAX_CACHED_WORDS
                    ]
                ]
            )
        self._known, self._ids, self._uses = (
            all_words.take(keep_indices),
            token_ids.take(keep_indices),
            frequencies[keep_indices],
        )
        return token_ids.take(cache_indices)

    def _spell(self, words: pa.StringArray) -> pa.ListArray:
        if not self._ranks.value:
            return self._spell_each(words)
        needs_fallback, has_space_run = (
            np.asarray(pc.match_substring_regex(words, pattern))
            for pattern in (FALLBACK_WORD_PATTERN, SPACE_RUN_PATTERN)
        )
        groups = [
            np.flatnonzero(mask)
            for mask in (
                ~needs_fallback & ~has_space_run,
                ~needs_fallback & has_space_run,
                needs_fallback,
            )
        ]
        fast_path_ids = [
            _encode_words(encoding, words.take(group))
            for encoding, group in zip(self._mergers, groups)
        ]
        token_ids = pa.concat_arrays(
            [*fast_path_ids, self._spell_each(words.take(groups[-1]))]
        )
        return token_ids.take(np.argsort(np.concatenate(groups), kind="stable"))

    def _spell_each(self, words: pa.StringArray) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(word, add_special_tokens=False)
            for word in np.asarray(words)
        )
        return pa.array((encoding.ids for encoding in encodings), TOKEN_IDS_TYPE)


def _encode_words(encoding: tiktoken.Encoding, words: pa.StringArray) -> pa.ListArray:
    """Return the token ids of each word. Tokens never span the separator, which has the highest id."""
    if not len(words):
        return pa.array([], TOKEN_IDS_TYPE)
    content, offsets = flatten_texts(words)
    joined_text = np.insert(content, offsets[1:], ord(SEPARATOR)).tobytes().decode()
    token_ids = encoding.encode_to_numpy(joined_text, allowed_special="all")
    is_separator = token_ids == encoding.max_token_value
    return to_list_array(
        token_ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    )


def _mark_word_ends(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a character known not to be whitespace."""
    is_word_end = np.append((content == 0x20) | (content == 0x0A), False)
    is_word_end[1:] &= content > 0x20
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_word_end[2:] &= content[:-1] != 0xC2
    is_word_end[3:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
    return is_word_end

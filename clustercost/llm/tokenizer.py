"""A byte-level BPE tokenizer for batches of texts, loaded from a ``tokenizer.json`` file."""

import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from clustercost.llm.batches import sizes_to_offsets
from clustercost.llm.merges import MergeTable
from clustercost.llm.normalizers import COLLAPSE_SPACES, Normalizer
from clustercost.llm.word_patterns import (
    WORD_PATTERN_WITH_SPACES,
    WORD_PATTERN_WITHOUT_SPACES,
    extract_words_without_spaces,
)
from clustercost.llm.words import TokenizedTexts

# Bytes that map to their own code point in the vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Tokenizer:
    """Encodes and decodes text as configured in ``tokenizer.json``, without inserting tokens.

    Special tokens already in the text are recognized. An unsupported configuration raises
    ``ValueError`` rather than silently producing different ids.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _validate_config(config)
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in rules],
            reach=max(map(len, vocab)),
        )
        alphabet = _build_byte_alphabet()
        self.inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.final_ids = np.array([vocab[char + suffix] for char in alphabet], np.int32)
        self.special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = regex.compile(
            b"(%s)" % b"|".join(map(regex.escape, longest_first))
        )
        self.word = regex.compile(_get_pre_tokenizer_pattern(config["pre_tokenizer"]))
        # If the pattern drops whitespace anyway, collapsing it would only erase chunk boundaries.
        skipped = (
            [COLLAPSE_SPACES]
            if self.word.pattern == WORD_PATTERN_WITHOUT_SPACES
            else []
        )
        steps = (
            step for step in _flatten_steps(config["normalizer"]) if step not in skipped
        )
        self.normalizer = Normalizer(steps)

        id_to_bytes = {token_id: token.encode() for token, token_id in vocab.items()}
        self.separator = b"" if config["decoder"] else b" "
        if config["decoder"]:
            char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
            id_to_bytes = {
                token_id: bytes(map(char_to_byte.get, token))
                for token, token_id in vocab.items()
            }
        id_to_bytes |= {token_id: token for token, token_id in self.special_ids.items()}
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, treating null as empty. BPE runs once per distinct word."""
        if self.word.pattern != WORD_PATTERN_WITHOUT_SPACES:
            return self._encode_each(
                texts.cast(pa.large_binary()).fill_null(b""), self._cut_texts
            )
        chunks = TokenizedTexts(texts)
        codes, distinct_chunks = chunks.numbered()
        encoded = self._encode_each(distinct_chunks, self._cut_chunks)
        return _concat_list_runs(encoded.take(codes), chunks.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text, skipping null and unknown ids. Null lists become empty."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.spellings))
        tokens = self.spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        known_tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        joined = pc.binary_join(known_tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_each(
        self, texts: pa.Array, pre_tokenize: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Encode UTF-8 texts, using ``pre_tokenize`` to split the text between special tokens."""
        parts, offsets, special_ids = self._split_at_specials(texts)
        words = pre_tokenize(parts)
        dict_encoded = words.values.dictionary_encode()
        tokens = self._merged(dict_encoded.dictionary).take(dict_encoded.indices)
        ordinary_ids = _concat_list_runs(tokens, words.offsets)
        if special_ids is None:
            return ordinary_ids
        return _concat_list_runs(pc.coalesce(special_ids, ordinary_ids), offsets)

    def _split_at_specials(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, pa.Array | None]:
        """Split on special tokens and return the parts, per-text offsets and special token ids."""
        if not any(
            pc.match_substring(texts, token).true_count for token in self.special_ids
        ):
            return texts, np.arange(len(texts) + 1), None
        parts_per_text = [self.special.split(text) for text in texts.to_pylist()]
        parts = list(chain.from_iterable(parts_per_text))
        ids = [
            [self.special_ids[part]] if part in self.special_ids else None
            for part in parts
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, parts_per_text), np.int64))
        return pa.array(parts, texts.type), offsets, pa.array(ids, pa.list_(pa.int32()))

    def _normalized(self, utf8: bytes) -> str:
        return self.normalizer(utf8.decode(errors="replace"))

    def _cut_texts(self, texts: pa.Array) -> pa.ListArray:
        words = [
            self.word.findall(self._normalized(text)) for text in texts.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    def _cut_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize chunks without ASCII whitespace in one pass by joining them as lines."""
        lines = b"\n".join([*chunks.to_numpy(zero_copy_only=False).tolist(), b""])
        return extract_words_without_spaces(self._normalized(lines))

    def _merged(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        symbols = self.inner_ids[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final_ids[data[ends]]
        word_ids = np.arange(len(words), dtype=np.int32)
        tokens, token_word_ids = self.merges.apply(symbols, word_ids.repeat(lengths))
        offsets = sizes_to_offsets(np.bincount(token_word_ids, minlength=len(words)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)


def _concat_list_runs(
    lists: pa.ListArray, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _build_byte_alphabet() -> list[str]:
    extra_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_points))
        for byte in range(256)
    ]


def _flatten_steps(stage: dict | None) -> Iterator[dict]:
    if stage and stage["type"] == "Sequence":
        for step in stage.get("normalizers") or stage.get("pretokenizers") or ():
            yield from _flatten_steps(step)
    elif stage:
        yield stage


def _get_pre_tokenizer_pattern(stage: dict | None) -> str:
    match list(_flatten_steps(stage)):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return WORD_PATTERN_WITH_SPACES
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {stage}")


def _validate_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    if model["type"] != "BPE" or any(model.get(option) for option in options):
        raise ValueError(f"only BPE models without {', '.join(options)} are supported")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder}")
    for token in config["added_tokens"]:
        flags = (token[flag] for flag in ("single_word", "lstrip", "rstrip"))
        is_normalized = token["normalized"] and config["normalizer"]
        if any(flags) or is_normalized or regex.search(r"\s", token["content"]):
            raise ValueError(f"unsupported added token: {token}")

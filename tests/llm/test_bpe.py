"""Test BPE token IDs and decoded texts against the tokenizers library."""

import json
import os
import random
from pathlib import Path

import pyarrow
import pytest
import regex
import tokenizers

from clustercost.llm import bpe, queries
from clustercost.llm.tokenizer import Tokenizer
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora, plain

FRAGMENTS = (
    *("a", "aa", "ha", "The", "'s", "'LL", "'", "!", "...", "-", "12", "²"),
    *("é", "́", "İ", "ΟΣ", "ß", "ǅ", "한", "가", "漢", "🙂"),
    *(" ", "  ", "\n", " ", "\x1c", "\x85", "\x00", "​", "᠎", " "),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
)


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_round_trips(
    path: str, texts: list[str | None]
) -> list[tuple[list[int], str]]:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [(ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_and_long_words_match_library(name):
    rng = random.Random(0)
    path = vocabulary_path(name)
    alphabets = ("etaoinshr", "ah", ["a" * 71, "h", "aa", "ha" * 40], "!.-=*", "😂🔥漢")
    long_words = ["".join(rng.choices(alphabet, k=4000)) for alphabet in alphabets]
    texts = [
        *corpora.generate_random_texts(FRAGMENTS, 3000, 20),
        *corpora.EDGE_CASE_TEXTS,
        *long_words,
    ]
    texts += ["a" * 300_001, "".join(corpora.generate_words(0, 60_000))]
    tokenizer = Tokenizer(Path(path).read_text(encoding="utf-8"))
    ids = tokenizer.encode(pyarrow.array(texts))
    results = zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())
    for text, actual, expected in zip(
        texts, results, library_round_trips(path, texts), strict=True
    ):
        assert actual == expected, ascii(text[:200])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encodes_batches_without_regular_words(name):
    tokenizer = Tokenizer(Path(vocabulary_path(name)).read_text(encoding="utf-8"))
    texts = [None, "", " \n", "\u00a0", "<|endoftext|>", "a"]
    for text, expected in zip(texts, library_round_trips(vocabulary_path(name), texts)):
        ids = tokenizer.encode(pyarrow.array([text], pyarrow.string()))
        assert (ids[0].as_py(), tokenizer.decode(ids)[0].as_py()) == expected


def test_uppercase_and_combining_marks_match_library_across_unicode_versions():
    characters = regex.findall(
        r"[\p{Lu}\p{Lt}\p{M}]", "".join(map(chr, range(0x20000)))
    )
    texts = [f"a{character}\u0323 a\u0301{character}" for character in characters]
    tokenizer = Tokenizer(Path(vocabulary_path()).read_text(encoding="utf-8"))
    batches = (
        pyarrow.array(texts[start : start + 32]) for start in range(0, len(texts), 32)
    )
    encoded = [ids for batch in batches for ids in tokenizer.encode(batch).to_pylist()]
    expected = [ids for ids, _ in library_round_trips(vocabulary_path(), texts)]
    assert [
        ascii(text)
        for text, actual, ids in zip(texts, encoded, expected)
        if actual != ids
    ] == []


def test_document_digests_match_library(spark, medium_data, tmp_path):
    rows = corpora.with_edge_case_rows(
        text for _, text in corpora.read_sample_rows(medium_data)
    )
    round_trips = library_round_trips(vocabulary_path(), [text for _, text in rows])
    expected = [
        (doc_id, len(ids), plain.sha256(" ".join(map(str, ids))), plain.sha256(decoded))
        for (doc_id, _), (ids, decoded) in zip(rows, round_trips)
    ]
    report = queries.token_round_trips(spark, corpora.write_documents(tmp_path, rows))
    assert_same_rows(report, expected)


def test_byte_level_decode_restores_text_and_skips_unknown_ids(spark):
    tokenizer = bpe.read_tokenizer(spark, vocabulary_path("byte_bpe_50k.json"))
    encoded = bpe.encode(
        corpora.documents(spark, enumerate(corpora.EDGE_CASE_TEXTS)), tokenizer
    )
    for text, decoded in collect_rows(
        bpe.decode(encoded, tokenizer).select("text", "decoded")
    ):
        assert decoded == (text or "")
    invalid_ids = spark.createDataFrame(
        [([64, None, -1, 10**6, 65],), (None,)], "ids array<int>"
    )
    assert_same_rows(
        bpe.decode(invalid_ids, tokenizer).select("decoded"), [("ab",), ("",)]
    )


def test_rejects_unsupported_normalizer():
    config = json.loads(Path(vocabulary_path()).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="normalizer"):
        Tokenizer(json.dumps(config | {"normalizer": {"type": "StripAccents"}}))

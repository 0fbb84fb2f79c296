"""Tests that the serialised BPE model matches tiktoken and round-trips to the original bytes."""

import base64
import hashlib
import random
import struct
import sys
import unicodedata

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from namesift.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, serialise_model
from namesift.llm.queries import RANK_FILE, token_digests
from namesift.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def load_encoding(path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def edge_case_texts() -> list[str]:
    """Return random edge-case strings, a sample of assigned Unicode characters and long repeats."""
    rng = random.Random(0)
    fragments = [
        *"a é 漢 7 ٣ 's 'LL ' ▁ <unk> . ĀĠ 😀".split(),
        *" \t\n\r\x00\x1c\x85\xa0\u2028\ufeff",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    characters = map(chr, [*range(0x3100), *range(0x3100, sys.maxunicode, 23)])
    assigned_chars = [
        char for char in characters if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    return [
        *texts,
        "".join(f"a{char}'s {char}  {char}" for char in assigned_chars),
        "x" * 5000,
        " " * 5000,
    ]


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer_dir, rank_file):
    tokenizer = BytePairTokenizer.from_rank_file(tokenizer_dir / rank_file)
    reference_encoding = load_encoding(tokenizer_dir / rank_file)
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, *enumerate(edge_case_texts())]
        )
    )
    encoded = docs.coalesce(2).select("text", tokenizer.encode("text").alias("ids"))
    for text, ids, decoded in encoded.withColumn(
        "decoded", tokenizer.decode("ids")
    ).collect():
        assert ids == reference_encoding.encode_ordinary(text or ""), text[:100]
        assert decoded == (text or "").encode()


def test_sample_digests_match_tiktoken(spark, monkeypatch, sample_dir, tokenizer_dir):
    monkeypatch.setattr("namesift.llm.bpe.MEMO_BYTES", 10_000)
    encode = load_encoding(tokenizer_dir / RANK_FILE).encode_ordinary
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = encode(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(token_digests(spark, sample_dir), expected)


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    model = serialise_model([*BYTE_TOKENS, b"bc", b"ab", b"aa", b"xyz"])
    assert (
        sentencepiece.SentencePieceProcessor(model_proto=model).get_score(257) == -257
    )
    encode = BytePairTokenizer(model).encode
    row = (
        spark.range(1)
        .select(*(encode(F.lit(text)) for text in ("abc", "aaa", "xyz")))
        .first()
    )
    assert tuple(row) == ([ord("a"), 256], [258, ord("a")], [259])


def test_null_ids_decode_to_null(spark):
    ids = create_small_df(
        spark, [(None,), ([],), ([104, None],), ([104, 255],)], "ids array<int>"
    )
    decoded = ids.select(BytePairTokenizer(serialise_model(BYTE_TOKENS)).decode("ids"))
    assert [row[0] for row in decoded.collect()] == [None, b"", None, b"h\xff"]


def test_rejects_vocabulary_with_missing_byte_token():
    with pytest.raises(ValueError, match="256 bytes"):
        serialise_model(BYTE_TOKENS[1:])

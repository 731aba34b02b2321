from __future__ import annotations

import json
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers.pre_tokenizers import ByteLevel

from spokehouse.llm import queries
from spokehouse.llm.pre_tokens import byte_level_pre_tokens
from spokehouse.llm.recipes import BYTE_VOCABULARY, WORD_VOCABULARY
from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm import corpus
from tests.support import get_sample_data_dir


def get_reference_token_counts(rows, vocabulary):
    return [
        (
            row[0],
            len((row[1] or "").encode()),
            len(corpus.get_reference_token_ids(vocabulary, row[1])),
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    ("vocabulary", "broadcast_rows"),
    [(BYTE_VOCABULARY, 0), (BYTE_VOCABULARY, 200), (WORD_VOCABULARY, 200)],
)
def test_edge_case_rows_match_reference_tokenizer(spark, vocabulary, broadcast_rows):
    rng = random.Random(0)
    parts = [*" \n\t 'asé1.!<|", "'s", "'ll", "  ", "<|endoftext|>", "́", "\U0001e4d0"]
    random_rows = [(100 + i, "".join(rng.choices(parts, k=12))) for i in range(500)]
    rows = corpus.make_edge_case_rows() + random_rows
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    counts = count_tokens(docs, resolve_tokenizer_path(vocabulary), broadcast_rows)
    corpus.assert_rows_equal(counts, get_reference_token_counts(rows, vocabulary))


def test_pre_tokens_match_reference_pre_tokenizer():
    def reference_pre_tokenize(text):
        for part in re.split("(<end>)", text):
            spans = [
                span
                for _, span in ByteLevel(add_prefix_space=False).pre_tokenize_str(part)
            ]
            yield from (
                [part]
                if part == "<end>"
                else (part[start:stop] for start, stop in spans)
            )

    rng = random.Random(0)
    random_chars = [
        chr(rng.choice([rng.randrange(0xD800), 0x1E000 + offset]))
        for offset in range(3000)
    ]
    parts = [
        *"   \n\t\x1c\x85\xa0\u2003\u3000''stlrevdmé1.<",
        "<end>",
    ] * 500 + random_chars
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(20_000)]
    pre_tokens = byte_level_pre_tokens(pa.array(texts), [b"<end>"])
    by_text = pa.ListArray.from_arrays(
        pre_tokens.offsets, pre_tokens.strings(np.arange(len(pre_tokens.starts)))
    )
    assert by_text.to_pylist() == [list(reference_pre_tokenize(text)) for text in texts]


def test_sample_documents_match_reference_tokenizer(spark):
    counts = queries.token_counts(spark, get_sample_data_dir("sf0.001"))
    assert counts.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    expected = get_reference_token_counts(
        corpus.read_sample_documents("sf0.001"), BYTE_VOCABULARY
    )
    corpus.assert_rows_equal(counts, [(*row, row[2] > 512) for row in expected])


def test_empty_table(spark):
    assert count_tokens(
        corpus.documents(spark, []), resolve_tokenizer_path(BYTE_VOCABULARY)
    ).isEmpty()


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_VOCABULARY)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "uncut.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(corpus.documents(spark, []), str(tmp_path / "uncut.json"))

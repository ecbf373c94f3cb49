"""Test that per-word tokenization produces the same token IDs as full-text tokenization."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from curbwatch.llm.policy import packing_vocabulary, shard_vocabulary
from curbwatch.llm.tokens import Vocabulary, tokenize
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_FRAGMENTS = (*"ab7Z.,'-|<  \n\n\t\r", "'s", *"é\u0301\u00a0\u3000\x1f\x85²Σ")


def tokenize_to_ids(texts: list[str | None], vocabulary: Vocabulary) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    batches = [batch.slice(0, len(texts) // 2), batch.slice(len(texts) // 2)]
    return [
        chunk.ids[start:end].tolist()
        for chunk in tokenize(batches, vocabulary, memory={})
        for start, end in zip(chunk.bounds, chunk.bounds[1:])
    ]


@pytest.mark.parametrize("load", [packing_vocabulary, shard_vocabulary])
def test_token_ids_match_full_text_tokenization(load):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 170_000),
        "a <|endoftext|>.b\n<|endoftext|> \n <|endoftext|>",
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(20_000)
    ]
    assert tokenize_to_ids(texts, load()) == plain.token_ids(texts, load())


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    token_to_id = {"e": 0, " ": 1, "o": 2, "e ": 3, "7": 4}
    vocabulary = Vocabulary(
        Tokenizer(models.BPE(token_to_id, [("e", " ")])).to_str(), end_id=70_000
    )
    assert tokenize_to_ids(["e o", "o e"], vocabulary) == [
        [3, 2, 70_000],
        [2, 1, 0, 70_000],
    ]
    assert vocabulary.narrowest_type() == "<u4"

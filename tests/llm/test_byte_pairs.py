"""Test that batch encoding matches the `tokenizers` library's ids while sending it little input."""

import json
from random import Random
from unittest import mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, trainers

from orderloom.llm import byte_pairs, tables
from tests.llm.support import make_edge_case_texts, make_random_prose


@pytest.fixture
def library() -> Tokenizer:
    return Tokenizer.from_file(tables.tokenizer_path(tables.BYTE_PAIR_FILE))


def assert_same_ids(reference_tokenizer: Tokenizer, texts: list[str]) -> None:
    ids = byte_pairs.BatchEncoder(reference_tokenizer.to_str().encode()).encode(
        pa.array(texts)
    )
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]


def test_encodes_each_word_once_without_pre_tokenizing_regardless_of_punctuation(
    library,
):
    def make_tokenizer_spy(config_json: str | bytes) -> mock.Mock:
        config = json.loads(config_json)
        tokenizer = mock.Mock(wraps=Tokenizer.from_str(json.dumps(config)))
        spies["split" if config.get("pre_tokenizer") else "merged"] = (
            tokenizer.encode_batch_fast
        )
        return tokenizer

    spies, words = {}, make_random_prose(0, 500)
    templates = (" {}", " {},", " {}.", " {}!", " {}?", " {}:", " {}1", " {}'s")
    texts = ["".join(map(template.format, words.split())) for template in templates]
    with mock.patch.object(
        byte_pairs,
        "Tokenizer",
        from_buffer=make_tokenizer_spy,
        from_str=make_tokenizer_spy,
    ):
        assert_same_ids(library, texts)
    input_sizes = {
        mode: sum(len(call.args[0][0]) for call in spies[mode].call_args_list)
        for mode in spies
    }
    assert input_sizes["split"] < 20
    assert sum(input_sizes.values()) < 1.25 * len(words)


@pytest.mark.parametrize("added", [[], ["<|endoftext|>", "a-t", "!\ns"], ["he", "é"]])
def test_splitting_preserves_ids_with_fully_merged_vocabulary(monkeypatch, added):
    # Synthetic data: letters from several scripts mixed with punctuation, digits and whitespace.
    fragments = [*"astéяɏ×÷”٣1!-' \n\n\t\xa0", "he", "ll", "<|endoftext|>"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [f"a{char}!{char}1{char} {char}\na" for char in map(chr, range(0x500))]
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    tokenizer.train_from_iterator(texts, trainers.BpeTrainer(initial_alphabet=alphabet))
    tokenizer.add_tokens(added)
    monkeypatch.setattr(byte_pairs, "_BLOCK_BYTES", 7)
    assert_same_ids(tokenizer, texts)


@pytest.mark.parametrize(
    "texts", [[""], [" "], ["word"], ["?!"], make_edge_case_texts()]
)
def test_encodes_alphabetic_non_alphabetic_and_mixed_batches(library, texts):
    assert_same_ids(library, texts)

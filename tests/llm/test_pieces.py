"""Encoding and decoding match the `sentencepiece` library."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from orderloom.llm import pieces, tables
from orderloom.llm.segmenter import Segmenter
from tests.llm.support import (
    make_edge_case_texts,
    make_edge_case_documents_df,
    make_random_prose,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def path() -> str:
    return tables.tokenizer_path(tables.SENTENCEPIECE_FILE)


def test_segmenter_finds_highest_scoring_segmentation():
    rng = Random(0)
    scores = {
        "".join(rng.choices("ab", k=n // 5 + 1)): -rng.random() for n in range(25)
    }

    def iter_segmentations(text):
        for end in range(1, len(text) + 1):
            if end == 1 or text[:end] in scores:
                yield from (
                    [text[:end], *rest] for rest in iter_segmentations(text[end:])
                )
        if not text:
            yield []

    def sum_scores(segmentation):
        return sum(scores.get(piece, -5) for piece in segmentation)

    segmenter = Segmenter(scores, unknown_score=-5)
    for text in ("".join(rng.choices("aaabbbc", k=10)) for _ in range(200)):
        assert "".join(segmenter.segment(text)) == text
        assert sum_scores(segmenter.segment(text)) == pytest.approx(
            max(map(sum_scores, iter_segmentations(text)))
        )


def test_bpe_model_matches_reference_on_edge_case_texts(path):
    model = pieces.PieceModel(Path(path).read_bytes())
    reference = SentencePieceProcessor(path)
    for texts in (make_edge_case_texts(200), make_edge_case_texts(1000), [""]):
        ids = model.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
        assert model.decode(ids).to_pylist() == [
            text.replace("▁", " ") for text in texts
        ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_matches_reference_on_edge_case_texts(path, byte_fallback):
    # Synthetic model: the same vocabulary with random log probabilities.
    proto = ModelProto.FromString(Path(path).read_bytes())
    rng = Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    proto.normalizer_spec.remove_extra_whitespaces = not byte_fallback
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = -rng.randint(32, 640) / 32
    model_bytes = proto.SerializeToString()
    texts = [*make_edge_case_texts()[:400], make_random_prose(0)]
    model = pieces.PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == list(map(reference.decode, ids.to_pylist()))


def test_unigram_rounding_breaks_ties_like_reference(path):
    # Synthetic data: log probabilities whose sums incur rounding error, and texts with many ties.
    proto = ModelProto.FromString(Path(path).read_bytes())
    rng = Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(1, 16)
    model_bytes = proto.SerializeToString()
    texts = [*make_edge_case_texts(), " ".join(make_edge_case_texts())]
    ids = pieces.PieceModel(model_bytes).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_bytes).encode(
        texts
    )


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_user_defined_pieces_are_not_split(path, kind):
    # Synthetic model: user-defined pieces that overlap each other and the base vocabulary.
    proto = ModelProto.FromString(Path(path).read_bytes())
    rng = Random(0)
    proto.trainer_spec.model_type = kind
    if kind == TrainerSpec.UNIGRAM:
        for piece in proto.pieces[259:]:
            piece.score = -rng.randint(32, 2**16) / 2**12
            piece.type = piece.UNUSED if rng.random() < 0.1 else piece.NORMAL
    first_added_id = len(proto.pieces)
    for text in ("<|endoftext|>", "<|endof", "|>the", "\n\n", "▁23", "🦔"):
        proto.pieces.add(piece=text, type=ModelProto.SentencePiece.USER_DEFINED)
    fragments = [
        *"<|endoftext|> <|endof text|> the".split(),
        "\n",
        " ",
        "23",
        "🦔",
        "é",
        "梦",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1000)]
    texts += [text + "\n\n\n" for text in texts]
    model_bytes = proto.SerializeToString()
    model = pieces.PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert set(range(first_added_id, len(proto.pieces))) <= set(
        ids.flatten().to_pylist()
    )
    assert model.decode(ids).to_pylist() == texts


def test_rejects_bpe_model_with_unused_pieces(path):
    proto = ModelProto.FromString(Path(path).read_bytes())
    proto.pieces[-1].type = ModelProto.SentencePiece.UNUSED
    with pytest.raises(ValueError, match="unused"):
        pieces.PieceModel(proto.SerializeToString())


def test_decodes_arbitrary_ids(spark, path):
    rng = Random(0)
    reference = SentencePieceProcessor(path)
    sequences = [[1, *rng.choices([0, *range(3, 300)], k=12), 2] for _ in range(300)]
    ids_df = make_df(
        spark, zip([*sequences, None, [], [None, -1, 10**6]]), "ids array<int>"
    )
    expected = [*map(reference.decode, sequences), "", "", reference.decode([0, 0, 0])]
    assert_rows(pieces.decode_pieces(ids_df, path).select("decoded"), zip(expected))


def test_sample_documents_round_trip(spark, sample_dir, path):
    docs = tables.read_documents(spark, sample_dir).collect()
    reference = SentencePieceProcessor(path)
    encoded = zip(docs, reference.encode([doc.text for doc in docs]))
    expected = [(doc.doc_id, ids, len(ids), True) for doc, ids in encoded]
    assert_rows(pieces.document_pieces(spark, sample_dir), expected)


def test_edge_case_rows_and_empty_input_round_trip(spark, path):
    docs_df = make_edge_case_documents_df(spark)
    reference = SentencePieceProcessor(path)
    decoded_df = pieces.decode_pieces(pieces.encode_pieces(docs_df, path), path)
    texts = [doc.text or "" for doc in docs_df.collect()]
    assert_rows(
        decoded_df.select("ids", "decoded"), zip(reference.encode(texts), texts)
    )
    assert_rows(
        pieces.decode_pieces(pieces.encode_pieces(docs_df.limit(0), path), path), []
    )

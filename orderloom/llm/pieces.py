"""SentencePiece encoding and decoding, with the same results as the `sentencepiece` library.

The library is used only to load the model and normalize text. For unigram models, the Viterbi pass
sums the pieces' log probabilities. Like the library, it does so in single precision over the whole
text, because rounding breaks ties between segmentations such as `aa a` and `a aa`.

BPE scores are merge ranks, so their sum is meaningless. Instead, every transition scores 0 and is
allowed only if BPE merging would leave the two pieces adjacent. The single valid path matches the
library's output. It does not depend on earlier words, so each distinct word is segmented only once.

User-defined pieces, such as chat template markers, are not split. Unigram models score them above
all other pieces, and BPE models extract them before applying any merges.
"""

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, groupby, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from orderloom.llm import tables
from orderloom.llm.merges import MergeRules
from orderloom.llm.segmenter import Segmenter
from orderloom.llm.tasks import distribute_package, make_text_udf
from orderloom.llm.words import TOKEN_IDS_TYPE, WordEncoder

_Piece = ModelProto.SentencePiece
_SPACE_MARK = "▁"
# Unigram models score an unknown character this far below the lowest piece score.
_UNKNOWN_PENALTY = 10.0
# Unigram score of a user-defined piece, per byte after the first.
_USER_DEFINED_BONUS = 0.1
# Piece types that the encoder matches against text, and those that decode to their own text.
_MATCHED = (_Piece.NORMAL, _Piece.USER_DEFINED)
_TEXTUAL = (*_MATCHED, _Piece.UNUSED)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_ROWS_PER_DECODE = 512


class PieceModel:
    """A unigram or BPE model. Pieces are stored with the space marker replaced by a plain space."""

    def __init__(self, file: bytes):
        model = _parse_model_proto(file)
        self._normalize = SentencePieceProcessor(model_proto=file).normalize
        self._kinds = kinds = [piece.type for piece in model.pieces]
        texts = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
        self._ids = {
            text: id_ for id_, text in enumerate(texts) if kinds[id_] in _MATCHED
        }
        self._byte_ids = {
            int(text[1:-1], 16): id_
            for id_, text in enumerate(texts)
            if kinds[id_] == _Piece.BYTE
        }
        self._unknown_id = kinds.index(_Piece.UNKNOWN)
        self._normalizer = model.normalizer_spec

        user_defined = {
            text for text, id_ in self._ids.items() if kinds[id_] == _Piece.USER_DEFINED
        }
        scores = {
            t: model.pieces[id_].score
            for t, id_ in self._ids.items()
            if t not in user_defined
        }
        is_unigram = model.trainer_spec.model_type == TrainerSpec.UNIGRAM
        self._segment = (
            _build_unigram_segmenter if is_unigram else _build_bpe_segmenter
        )(scores, user_defined)
        self._whole_texts = is_unigram or any(
            " " in text.lstrip(" ") for text in self._ids
        )
        self._by_word = WordEncoder(self._is_border, self._encode_words)

        surfaces = {
            id_: text.encode()
            for id_, text in enumerate(texts)
            if kinds[id_] in _TEXTUAL
        }
        surfaces |= {id_: bytes([byte]) for byte, id_ in self._byte_ids.items()}
        surfaces[self._unknown_id] = model.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array([surfaces.get(id_, b"") for id_ in range(len(kinds))])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        normalized = (
            self._normalize(text.as_py()).replace(_SPACE_MARK, " ") for text in texts
        )
        return self._by_word.encode(pa.array(normalized, pa.string()))

    def _is_border(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space & ~np.roll(is_space, 1) & (not self._whole_texts)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        return pa.array(map(self._encode_word, words.to_pylist()), TOKEN_IDS_TYPE)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        pieces = self._segment(word)
        vocab_ids = tuple(map(self._ids.get, pieces))
        if None not in vocab_ids:
            return vocab_ids
        ids = []
        for in_vocab, run in groupby(pieces, self._ids.__contains__):
            if in_vocab:
                ids += map(self._ids.get, run)
            elif self._byte_ids:
                ids += map(self._byte_ids.get, "".join(run).encode())
            else:
                ids.append(self._unknown_id)
        return tuple(ids)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = []
        for content, (start, end) in zip(joined.to_pylist(), pairwise(offsets)):
            text = content[self._added_spaces(ids[start:end]) :].decode(
                errors="surrogateescape"
            )
            texts.append(_ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text))
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count leading spaces to strip: the dummy prefix, or all if the model trims whitespace."""
        trims_spaces = self._normalizer.remove_extra_whitespaces
        count = 0
        for id_ in (id_ for id_ in ids if self._kinds[id_] != _Piece.CONTROL):
            surface = (
                self._surfaces[id_].as_py() if self._kinds[id_] in _TEXTUAL else b""
            )
            count += surface.startswith(b" ") and (
                trims_spaces or self._normalizer.add_dummy_prefix
            )
            if surface != b" " or not trims_spaces:
                break
        return count


def _build_unigram_segmenter(
    scores: dict[str, float], user_defined: set[str]
) -> Callable[[str], list[str]]:
    byte_lengths = {
        piece: len(piece.replace(" ", _SPACE_MARK).encode()) for piece in user_defined
    }
    bonuses = {
        piece: _USER_DEFINED_BONUS * (length - 1)
        for piece, length in byte_lengths.items()
    }
    float32_scores = {
        piece: np.float32(score) for piece, score in (scores | bonuses).items()
    }
    return Segmenter(
        float32_scores, np.float32(min(scores.values()) - _UNKNOWN_PENALTY)
    ).segment


def _build_bpe_segmenter(
    scores: dict[str, float], user_defined: set[str]
) -> Callable[[str], list[str]]:
    """Build a segmenter that matches user-defined pieces leftmost-longest and runs BPE on the rest."""
    rules = MergeRules(lambda left, right: -scores.get(left + right, -inf))
    may_follow = lru_cache(maxsize=2**17)(rules.may_follow)
    segment = Segmenter(dict.fromkeys(scores, 0.0), 0.0, may_follow).segment
    if not user_defined:
        return segment
    longest_first = sorted(user_defined, key=len, reverse=True)
    split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split

    def segment_with_user_defined(word: str) -> list[str]:
        segmentations = (
            [part] if part in user_defined else segment(part) for part in split(word)
        )
        return list(chain.from_iterable(segmentations))

    return segment_with_user_defined


def _parse_model_proto(file: bytes) -> ModelProto:
    model = ModelProto.FromString(file)
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("the model must be of the unigram or the byte-pair kind")
    has_unused = any(piece.type == _Piece.UNUSED for piece in model.pieces)
    if has_unused and model.trainer_spec.model_type == TrainerSpec.BPE:
        raise ValueError("byte-pair models with unused pieces are not supported")
    return model


@lru_cache(maxsize=1)
def _load_model(file: bytes) -> PieceModel:
    return PieceModel(file)


def _apply_model_to_text(
    docs: DataFrame,
    model_path: str,
    batch_fn: Callable[[PieceModel, pa.StringArray], pa.Array],
    result_type: str,
) -> Column:
    model = tables.broadcast_tokenizer(docs.sparkSession, model_path)
    _parse_model_proto(model.value)
    model_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: batch_fn(_load_model(model.value), texts),
        result_type,
        2**23,
    )
    return model_udf("text")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each full `text` into `ids` and `n_tokens`, with no BOS or EOS id and no shuffle.

    Null and empty texts have no ids. Out-of-vocabulary characters fall back to byte pieces if the
    model has them, otherwise to the unknown id. All rows are preserved, including duplicates, and
    existing `ids` and `n_tokens` columns are overwritten.
    """
    ids = _apply_model_to_text(docs, model_path, PieceModel.encode, "array<int>")
    return docs.withColumn("ids", ids).withColumn("n_tokens", size("ids").cast("long"))


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `decoded` with the text decoded from each row's `ids`.

    Null and empty lists decode to an empty string. Control ids are skipped, null and out-of-range
    ids are treated as unknown, and each invalid UTF-8 byte becomes U+FFFD.
    """
    distribute_package(df.sparkSession)
    model = tables.broadcast_tokenizer(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = (
            id_lists.slice(i, _ROWS_PER_DECODE)
            for i in range(0, len(id_lists), _ROWS_PER_DECODE)
        )
        return pa.concat_arrays(
            [_load_model(model.value).decode(chunk) for chunk in chunks]
        )

    return df.withColumn("decoded", decode("ids"))


def encode_and_verify(
    docs: DataFrame, model_path: str, keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns, `ids`, `n_tokens` and `round_trip` (whether ids decode to the text).

    The check fails for texts that contain the space marker or are changed by normalization. Both
    steps run in one UDF, because Spark would encode twice if the ids were both selected and decoded.
    """

    def check_round_trip(model: PieceModel, texts: pa.StringArray) -> pa.Array:
        ids = model.encode(texts)
        return pc.make_struct(
            ids, pc.equal(model.decode(ids), texts), field_names=["ids", "same"]
        )

    result = _apply_model_to_text(
        docs, model_path, check_round_trip, "struct<ids: array<int>, same: boolean>"
    )
    columns = [result.ids, size(result.ids).cast("long"), result.same]
    return docs.select(*keep, *columns).toDF(*keep, "ids", "n_tokens", "round_trip")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token ids of every document, with a round-trip check."""
    model_path = tables.tokenizer_path(tables.SENTENCEPIECE_FILE)
    return encode_and_verify(
        tables.read_documents(spark, data_dir), model_path, keep=["doc_id"]
    )

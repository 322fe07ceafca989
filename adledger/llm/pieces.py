"""Encoding and decoding that exactly match SentencePiece for BPE models.

The SentencePiece library only reads the model file. ``BacktrackingEncoder`` encodes texts word by
word, which gives identical results because no piece crosses a word boundary.
"""

import codecs
import re
from array import array
from collections.abc import Callable, Collection
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from adledger.llm.backtracking import BacktrackingEncoder
from adledger.llm.batches import (
    list_array,
    broadcast_with_worker_cache,
    streaming_udf,
    struct_array,
)
from adledger.llm.columns import with_fields
from adledger.llm.word_memory import WordEncodingCache

_SPACE_MARK = "\u2581"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_PROBE_TEXT = (
    "  \uff37ide \ufb01 ligatures,\tunmistakably\n  reinterpreted e\u0301 \U00020000 "
)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, without BOS or EOS tokens.

    Null or empty text yields an empty list, and encoding time is linear in text length. Rows are
    encoded independently, so duplicate rows get the same ids and empty input gives empty output.
    An existing ``ids`` column is replaced; other columns are preserved, including nulls. The model
    must be a BPE model with byte fallback and no normalization, and is loaded on the driver.
    """
    get_codec = _broadcast_codec(docs, model_file)
    encode_udf = streaming_udf(lambda texts: get_codec().encode(texts), "array<int>")
    return docs.withColumn("ids", encode_udf("text"))


def decode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null lists are treated as empty and null ids are skipped.

    Each invalid UTF-8 byte becomes U+FFFD, and an out-of-vocabulary id raises an error. Rows and
    other columns are handled as in ``encode_pieces``.
    """
    get_codec = _broadcast_codec(docs, model_file)
    decode_udf = streaming_udf(lambda ids: get_codec().decode(ids), "string")
    return docs.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in a single pass through a Python worker."""
    get_codec = _broadcast_codec(docs, model_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return struct_array(ids=ids, decoded=get_codec().decode(ids))

    round_trip_udf = streaming_udf(
        round_trip, "struct<ids: array<int>, decoded: string>"
    )
    return with_fields(docs, round_trip_udf("text"))


def _broadcast_codec(docs: DataFrame, model_file: str) -> Callable[[], "PieceCodec"]:
    model = SentencePieceProcessor(model_file=model_file)
    if PieceCodec(model).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        model.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{model_file} is not a merge model that leaves text unnormalized"
        )
    return broadcast_with_worker_cache(docs.sparkSession, PieceCodec, model)


def _build_word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits text only at boundaries no piece crosses.

    Characters that occur in the same piece belong to one class, such as the letters of a script.
    A word is a run of characters from one class or a standalone character, including any leading
    spaces. A run of spaces followed by neither is also a word.
    """
    char_classes: dict[str, frozenset[str]] = {}
    for piece in (piece.lstrip(" ") for piece in pieces):
        if len(piece) > 1 and not char_classes.get(piece[0], frozenset()).issuperset(
            piece
        ):
            merged = frozenset(piece).union(
                *(char_classes.get(char, ()) for char in piece)
            )
            char_classes.update(dict.fromkeys(merged, merged))
    standalone_chars = {piece for piece in pieces if len(piece) == 1} - {
        " ",
        *char_classes,
    }

    def one_of(characters: Collection[str]) -> str:
        return f"[{re.escape(''.join(sorted(characters)))}]"

    patterns = [
        f"{one_of(char_class)}+" for char_class in dict.fromkeys(char_classes.values())
    ]
    patterns += [one_of(standalone_chars)] if standalone_chars else []
    return re.compile(f" *+(?:{'|'.join(patterns)})| +|.", re.DOTALL)


class PieceCodec:
    """Encodes Arrow arrays of texts into lists of token ids and decodes them back."""

    def __init__(self, model: SentencePieceProcessor):
        vocab: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        self._surfaces: list[bytes] = []
        for id_ in range(len(model)):
            piece = model.id_to_piece(id_).replace(_SPACE_MARK, " ")
            if model.is_byte(id_):
                self._byte_ids[byte := int(piece.strip("<>"), 16)] = id_
                self._surfaces.append(bytes([byte]))
            elif model.is_control(id_) or model.is_unknown(id_):
                self._surfaces.append(model.decode([id_]).encode())
            else:
                vocab[piece] = id_
                self._surfaces.append(piece.encode())
        if len(self._byte_ids) < 256 or any(
            " " in piece.lstrip(" ") for piece in vocab
        ):
            raise ValueError(
                "the model needs byte fallback and pieces that stay within a word"
            )

        self._encoder = BacktrackingEncoder(
            vocab, {p: model.get_score(i) for p, i in vocab.items()}
        )
        self._word_openers = {id_ for piece, id_ in vocab.items() if piece[0] == " "}
        self._characters = {piece for piece in vocab if len(piece) == 1}
        self._words = _build_word_pattern(vocab)
        self._memory = WordEncodingCache(self._encode_word)
        self._surface_array = pa.array(self._surfaces)
        self._is_silent = np.array([not surface for surface in self._surfaces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids, prepending a space as SentencePiece does."""
        prefixed = (
            f" {text}".replace(_SPACE_MARK, " ") if text else ""
            for text in texts.tolist()
        )
        word_lists = map(self._words.findall, prefixed)
        encoded = (
            b"".join(map(self._memory.__getitem__, words)) for words in word_lists
        )
        return list_array([np.frombuffer(ids, np.intc) for ids in encoded], np.int32)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        texts = []
        for ids in id_lists.fill_null([]):
            ids = ids.values.drop_null()
            text = self._plain_text(ids)
            if text is None:
                text = self._repaired_text(ids.tolist())
            first_id = next(
                (id_ for id_ in ids.to_numpy() if not self._is_silent[id_]), None
            )
            texts.append(text[1:] if first_id in self._word_openers else text)
        return pa.array(texts, pa.string())

    def _encode_word(self, word: str) -> bytes:
        if word[0] in self._characters:
            return array("i", self._encoder.encode(word)).tobytes()
        return array("i", map(self._byte_ids.get, word.encode())).tobytes()

    def _plain_text(self, ids: pa.Array) -> str | None:
        """Decode ids with one Arrow join. Return None on control tokens or invalid UTF-8."""
        if self._is_silent[ids.to_numpy()].any():
            return None
        surfaces = pa.ListArray.from_arrays(
            [0, len(ids)], self._surface_array.take(ids)
        )
        try:
            return codecs.decode(pc.binary_join(surfaces, b"")[0].as_buffer())
        except UnicodeDecodeError:
            return None

    def _repaired_text(self, ids: list[int]) -> str:
        """Decode runs between control tokens separately and map each invalid byte to U+FFFD."""
        runs = groupby(map(self._surfaces.__getitem__, ids), key=bool)
        text = "".join(
            b"".join(run).decode(errors="surrogateescape") for _, run in runs
        )
        return _ESCAPED_BYTE.sub("\ufffd", text)

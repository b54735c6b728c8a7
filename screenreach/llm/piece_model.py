"""SentencePiece vocabulary loading and detection of split points that no piece can span."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from screenreach.errors import ModelError
from screenreach.llm.arrays import is_utf8_char_start

SPACE_MARK = "▁"

# No piece contains this character, so the text on either side is encoded independently.
TEXT_SEPARATOR = "\n"

# Any case, width or whitespace normalisation would change this text.
_NORMALISER_PROBE = " A  ﬁ\t①Ａé \n "


class PieceModel:
    """A byte-fallback model whose normaliser only escapes spaces and adds a leading space."""

    def __init__(self, proto: bytes) -> None:
        self.processor = model = SentencePieceProcessor(model_proto=proto)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.spellings = [
            (
                ""
                if any(check(piece) for check in special_checks)
                else model.id_to_piece(piece)
            )
            for piece in range(model.vocab_size())
        ]
        self.spellings = [
            spelling.replace(SPACE_MARK, " ") for spelling in self.spellings
        ]
        self.piece_ids = {
            text.encode(): piece for piece, text in enumerate(self.spellings) if text
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._require_supported()

        vocab_bytes = np.frombuffer(
            TEXT_SEPARATOR.encode().join(self.piece_ids), np.uint8
        )
        self.cuts = np.ones((256, 256), bool)
        self.cuts[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self.cuts[ord(TEXT_SEPARATOR), :] = self.cuts[:, ord(TEXT_SEPARATOR)] = True
        self.cuts &= is_utf8_char_start(np.arange(256))

    def _require_supported(self) -> None:
        expected = f" {_NORMALISER_PROBE}".replace(" ", SPACE_MARK)
        characters = set("".join(self.spellings))
        if self.processor.normalize(_NORMALISER_PROBE) != expected:
            raise ModelError(
                "The model must add a leading space and normalise nothing."
            )
        if self.processor.unk_id() in self.byte_ids:
            raise ModelError("The model must have byte fallback.")
        if TEXT_SEPARATOR in characters or any(
            char.encode() not in self.piece_ids for char in characters
        ):
            raise ModelError(
                "Pieces must consist of known characters other than the line feed."
            )

    @staticmethod
    def prepare(texts: pa.Array) -> pa.Array:
        """Replace space markers with plain spaces and prepend a space to each non-empty text."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def encode_alone(self, normalised_text: str) -> list[int]:
        """Encode normalised text with SentencePiece without adding another leading space."""
        return self.processor.encode(TEXT_SEPARATOR + normalised_text)[2:]


@lru_cache(maxsize=2)
def piece_model(proto: bytes) -> PieceModel:
    """Parse a serialised model, caching the result per process."""
    return PieceModel(proto)

"""A SentencePiece vocabulary as NumPy tables, and how texts are cut before they are looked up."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np

SPACE = 0x2581  # the character that stands for a space inside pieces
#: Characters that no piece has, so they are written in bytes: that mark in a text, and NUL, which a hash would skip.
OUTSIDE = {0x110000: "\u2581", 0x110001: "\0"}
#: The hash of a string is the sum of its characters times falling powers of BASE, the last one times BASE.
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_PENALTY = 10.0
#: BPE models hold merge ranks instead of probabilities; those follow from 1 / (rank + RANK_OFFSET), as word counts do.
RANK_OFFSET = 100
#: Words with more characters are segmented one after another, since few others are as long.
LONG = 64
STOP = np.uint64(0x110002)  # stands between words and is in no piece
CHUNK = 1 << 16
#: Spaces belong to the word that follows them.
WORD = re.compile(r" *[^ ]+| +")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class PieceTable:
    """Pieces by sorted hash, with their ids and scores, and the ids of the 256 bytes."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    seen: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray
    longest: int
    unknown_score: float

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position in the table of each hash, or -1. A bitmap answers most misses."""
        flat = hashes.ravel()
        found = np.full(flat.shape, -1, dtype=np.int32)
        maybe = np.flatnonzero(self.seen[flat >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, flat[maybe]), len(self.keys) - 1)
        hit = self.keys[at] == flat[maybe]
        found[maybe[hit]] = at[hit]
        return found.reshape(hashes.shape)


def code_points(words: list[str]) -> np.ndarray:
    """The characters of all words one after another, as pieces spell them."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    for code, character in OUTSIDE.items():
        codes[codes == ord(character)] = code
    codes[codes == 32] = SPACE
    return codes


def utf8_sizes(codes: np.ndarray) -> np.ndarray:
    sizes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    for code, character in OUTSIDE.items():
        sizes[codes == code] = len(character.encode())
    return sizes


def load_pieces(path: str | None = None) -> PieceTable:
    """Read a model file with byte pieces, in which spaces occur only at the start of pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or default_model())
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    byte_ids = np.array([i for i in range(size) if model.is_byte(i)], dtype=np.int32)
    if [names[i] for i in byte_ids] != [f"<0x{b:02X}>" for b in range(256)]:
        raise ValueError("the model needs a piece for each byte")
    plain = [i for i in range(size)
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(re.search("[^▁]▁", names[i]) for i in plain):
        raise ValueError("a piece goes on after a space, so words cannot be encoded one by one")
    longest = max(len(names[i]) for i in plain)
    letters = np.array([[ord(c) for c in names[i].ljust(longest, "\0")] for i in plain], dtype=np.uint64)
    hashes = np.zeros(len(plain), dtype=np.uint64)
    for column in letters.T:
        hashes = np.where(column > 0, (hashes + column) * BASE, hashes)
    order = np.argsort(hashes)
    keys = hashes[order]
    if (keys[1:] == keys[:-1]).any():
        raise ValueError("two pieces have the same hash")
    seen = np.zeros(1 << 20, dtype=bool)
    seen[keys >> np.uint64(44)] = True
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.rint(scores)).all():
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + RANK_OFFSET)
    texts = [name.replace("▁", " ").encode() for name in names]
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    for i in set(range(size)) - set(plain) - set(byte_ids.tolist()):
        texts[i] = b""
    return PieceTable(keys, np.array(plain, dtype=np.int32)[order], scores[order], seen, texts, byte_ids,
                      longest, float(scores.min()) - UNKNOWN_PENALTY)


def segment_long(words: list[str], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Best piece ids of each word, word by word, and their number per word, in time linear in the characters.

    The pieces that end in a chunk of the text are looked up together; then the
    best last piece is chosen position by position. A character that no piece
    covers appears as -1 less its code point.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1)
    codes = np.full(ends[-1] if len(ends) else 0, STOP)
    codes[np.delete(np.arange(len(codes)), ends - 1)] = code_points(words)
    back, last = np.ones(len(codes) + 1, dtype=np.int32), np.zeros(len(codes) + 1, dtype=np.int64)
    best = [0.0]
    for lo in range(0, len(codes), CHUNK):
        begin = max(0, lo - table.longest + 1)
        part = codes[begin:lo + CHUNK]
        hashes, found = np.zeros(len(part) + 1, dtype=np.uint64), []
        for length in range(1, min(len(part), table.longest) + 1):
            hashes = (hashes[:len(part) - length + 1] + part[length - 1:]) * BASE
            piece = table.find(hashes)
            of = np.flatnonzero((piece >= 0) & (np.arange(len(piece)) + begin + length > lo))
            found.append(np.stack([of + begin + length, np.full(len(of), length), piece[of]]))
        at, lengths, piece = np.concatenate(found, axis=1)
        order = np.lexsort((lengths, at))
        at, lengths, piece = at[order], lengths[order], piece[order]
        options = zip(at.tolist(), lengths.tolist(), table.scores[piece].tolist(), table.ids[piece].tolist())
        option = next(options, None)
        offset = lo - len(best) + 1  # best[i] is the score up to position offset + i
        for end, code in enumerate(codes[lo:lo + CHUNK].tolist(), lo + 1):
            top, step, chosen = best[-1] + table.unknown_score, 1, -1 - code
            while option is not None and option[0] == end:
                score = best[end - option[1] - offset] + option[2]
                # a piece for the character itself counts even where it scores less; of equal scores the longest last piece
                if option[1] == 1 or score >= top:
                    top, step, chosen = score, option[1], option[3]
                option = next(options, None)
            best.append(0.0 if code == STOP else top)
            back[end], last[end] = step, chosen
        best = best[-table.longest:]
    taken = np.zeros(len(codes) + 1, dtype=bool)
    steps = back.tolist()
    for end, size in zip((ends - 1).tolist(), sizes.tolist()):
        begin = end - size
        while end > begin:
            taken[end] = True
            end -= steps[end]
    counts = np.diff(np.concatenate([[0], np.cumsum(taken)])[np.concatenate([[0], ends])])
    return last[taken], counts

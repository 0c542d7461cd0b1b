"""Alignment of two tokenisations of the same texts: which tokens of one end together with which of the other.

Both tokenizers encode every text in full. Where tokens of both end at the same
byte and a token with a leading space follows in both, the text is cut into
windows, mostly single words. The alignment of a window depends on its token ids
alone, so each distinct pair of id sequences is worked out once and remembered.

Tokens that end together hold the same last bytes, so one is a suffix of the
other. That bounds the number of linked id pairs by the two vocabularies,
whatever the size of the corpus: ``possible_pairs`` lists them all. Links are
stored as positions in that list, and the counts over the whole corpus fit in an
array of that length.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from nearcopy.llm.batches import text_slices
from nearcopy.llm.sentence_pieces import gather
from nearcopy.session import cut_lineage

#: How byte-level vocabularies cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of aligned windows that a worker remembers.
KNOWN_BYTES = 64 << 20
#: Marks the ids of the second tokenizer where both kinds stand together.
B = np.uint32(1 << 31)


@dataclass
class Vocabulary:
    """The bytes of every token id, and a function from texts to lists of ids."""

    tokens: list[bytes]
    encode: Callable[[list[str]], list[list[int]]]

    def __post_init__(self):
        self.sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.spaced = np.fromiter((t.startswith(b" ") for t in self.tokens), bool, len(self.tokens))


def _byte_level(path: str) -> Vocabulary:
    """A byte-level BPE file. Its merges are in the order of their ids, so ids serve as ranks."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    # bytes that print stand for themselves, the others for characters from 256 on
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {chr(b): b for b in printing} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printing)}
    names = {i: name for name, i in model["model"]["vocab"].items() if name not in special}
    tokens = [bytes(letters[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
    merged = [model["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
              for m in model["model"]["merges"]]
    splitter = model["pre_tokenizer"]
    if model["normalizer"] or splitter["type"] != "ByteLevel" or not splitter.get("use_regex", True) or merged != sorted(merged):
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    ranks = {token: i for i, token in enumerate(tokens) if token}
    coder = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(tokens, lambda texts: [coder.encode_ordinary(" " + text) for text in texts])


def _sentence_pieces(path: str) -> Vocabulary:
    """A SentencePiece model, which itself puts a space before the text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def spelled(i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            return b""
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()

    return Vocabulary([spelled(i) for i in range(model.get_piece_size())], lambda texts: model.encode(texts, num_threads=1))


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """A vocabulary file: ``.json`` for byte-level BPE, ``.model`` for SentencePiece."""
    return _sentence_pieces(path) if path.endswith(".model") else _byte_level(path)


def default_vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def possible_pairs(a: Vocabulary, b: Vocabulary) -> np.ndarray:
    """All pairs of ids of which one token is a suffix of the other, as ``a_id << 32 | b_id`` in order."""
    ids: list[dict[bytes, list[int]]] = []
    for vocabulary in (a, b):
        ids.append(defaultdict(list))
        for i, token in enumerate(vocabulary.tokens):
            if token:
                ids[-1][token].append(i)
    codes = [i << 32 | j for token, left in ids[0].items() for at in range(len(token)) for j in ids[1].get(token[at:], ())
             for i in left]
    codes += [i << 32 | j for token, right in ids[1].items() for at in range(1, len(token)) for i in ids[0].get(token[at:], ())
              for j in right]
    return np.unique(np.array(codes, dtype=np.int64))


def interleave(a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray,
               groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per group its A ids, then its B ids marked with ``B``; and how many of each a group has."""
    a_count, b_count = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    mixed = np.empty(len(a_ids) + len(b_ids), dtype=np.uint32)
    mixed[np.arange(len(a_ids)) + (np.cumsum(b_count) - b_count)[a_group]] = a_ids
    mixed[np.arange(len(b_ids)) + np.cumsum(a_count)[b_group]] = b_ids | B
    return mixed, a_count, b_count


class Aligner:
    """Aligns texts window by window and remembers the windows it has met, up to a bound."""

    def __init__(self, a: Vocabulary, b: Vocabulary, pairs: np.ndarray):
        self.a, self.b, self.pairs = a, b, pairs
        numbers = [str(i).encode() for i in range(max(len(a.tokens), len(b.tokens)))]
        self.number_sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
        self.number_starts = np.cumsum(self.number_sizes + 1) - self.number_sizes - 1
        self.numbers = np.frombuffer(b",".join(numbers) + b",", dtype=np.uint8)
        self.forget()

    def forget(self) -> None:
        """Windows by their ids; for each, its groups as text and the pair of last tokens of each group."""
        self.known: dict[bytes, int] = {}
        self.text, self.links = np.zeros(0, dtype=np.uint8), np.zeros(0, dtype=np.int32)
        self.text_sizes = self.link_sizes = np.zeros(0, dtype=np.int64)

    def align(self, windows: list[bytes]) -> None:
        """Work out new windows, all at once."""
        ids = np.frombuffer(b"".join(windows), dtype=np.uint32)
        until = np.cumsum(np.fromiter(map(len, windows), np.int64, len(windows)) // 4)
        of_b = ids >= B
        a_ids, b_ids = ids[~of_b], ids[of_b] ^ B
        a_ends, b_ends = np.cumsum(self.a.sizes[a_ids]), np.cumsum(self.b.sizes[b_ids])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        mixed, a_count, b_count = interleave(a_ids, np.searchsorted(ends, a_ends), b_ids, np.searchsorted(ends, b_ends), len(ends))
        last_b = np.cumsum(a_count + b_count) - 1
        last_a = last_b - b_count
        plain = mixed & ~B
        links = np.searchsorted(self.pairs, plain[last_a].astype(np.int64) << 32 | plain[last_b]).astype(np.int32)
        sizes = self.number_sizes[plain] + 1
        text, at = gather(self.numbers, self.number_starts[plain], sizes), np.cumsum(sizes) - 1
        text[at[last_a]], text[at[last_b]] = ord("|"), ord(";")
        self.known.update(zip(windows, range(len(self.known), len(self.known) + len(windows))))
        self.text, self.links = np.concatenate([self.text, text]), np.concatenate([self.links, links])
        self.text_sizes = np.concatenate([self.text_sizes, np.diff(at[until - 1], prepend=-1)])
        self.link_sizes = np.concatenate([self.link_sizes, np.diff(np.searchsorted(last_b, until), prepend=0)])

    def windows(self, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each window of a run of texts, and the byte at which it ends."""
        a_ends, b_ends = np.cumsum(self.a.sizes[a_ids]), np.cumsum(self.b.sizes[b_ids])
        a_cut, b_cut = (np.append(v.spaced[ids[1:]], True) for v, ids in ((self.a, a_ids), (self.b, b_ids)))
        ends = np.intersect1d(a_ends[a_cut], b_ends[b_cut], assume_unique=True)
        mixed, a_count, b_count = interleave(a_ids, np.searchsorted(ends, a_ends), b_ids, np.searchsorted(ends, b_ends), len(ends))
        content, until = mixed.tobytes(), (np.cumsum(a_count + b_count) * 4).tolist()
        keys = [content[lo:hi] for lo, hi in zip([0, *until], until)]
        if len(self.text) > KNOWN_BYTES:
            self.forget()
        if new := list(set(keys).difference(self.known)):
            self.align(new)
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys)), ends


def _same_bytes(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each text, whether its tokens' bytes are those of the text."""
    sizes = vocabulary.sizes[ids]
    content = gather(vocabulary.bytes, vocabulary.starts[ids], sizes).tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *counts])].tolist()
    return np.array([content[lo:hi] == text for lo, hi, text in zip(ends, ends[1:], texts)], dtype=bool)


def _align_batch(part: pa.RecordBatch, aligner: Aligner) -> pa.RecordBatch:
    texts = part.column("text").to_pylist()
    whole = [(" " + text).encode() for text in texts]
    encoded = []
    good = np.array([bool(text) for text in texts], dtype=bool)
    for vocabulary in (aligner.a, aligner.b):
        ids = vocabulary.encode(texts)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum())
        good &= _same_bytes(vocabulary, flat, counts, whole)
        encoded.append((flat, counts))
    (a_ids, n_a), (b_ids, n_b) = ((flat[np.repeat(good, counts)], np.where(good, counts, 0)) for flat, counts in encoded)
    number, ends = aligner.windows(a_ids, b_ids) if good.any() else (np.zeros(0, dtype=np.int64),) * 2
    # every text begins with a space, so no window reaches into the next one
    until = np.searchsorted(ends, np.cumsum(np.where(good, list(map(len, whole)), 0)), side="right")
    bounds = np.concatenate([[0], until])

    def told(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is known of all windows, one after another, and where each text ends in it."""
        taken = sizes[number]
        return (gather(values, (np.cumsum(sizes) - sizes)[number], taken),
                np.concatenate([[0], np.cumsum(taken)])[bounds])

    links, offsets = told(aligner.links, aligner.link_sizes)
    groups, at = told(aligner.text, aligner.text_sizes)
    groups = groups.tobytes()
    hashes = [hashlib.sha256(groups[lo:hi - 1]).hexdigest() if lo < hi else "" for lo, hi in zip(at, at[1:])]
    return pa.RecordBatch.from_arrays(
        [part.column("kept"), pa.array(n_a), pa.array(n_b), pa.array(np.diff(offsets)), pa.array(hashes, pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(links, pa.int32()))],
        ["kept", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def align_documents(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                    a_model: str | None = None, b_model: str | None = None) -> DataFrame:
    """The ``keep`` columns and how the tokens of two vocabularies, A and B, align in each text.

    Both encode the text after a space, without special tokens. ``n_a`` and
    ``n_b`` count tokens. Bytes at which tokens of both end cut them into
    ``n_groups`` groups, hashed in order as ``groups_sha256``. The last tokens of
    a group are linked (``n_links``). ``count_sum`` adds up how often the linked
    ids are linked in all texts; ``n_best`` counts the links that are the most
    frequent ones of their B id, ties included.

    Null and empty texts, and texts that the tokens of A or B do not spell
    exactly, have no tokens: zeros and an empty hash. Repeated rows count each.
    """
    paths = default_vocabularies()
    a_model, b_model = a_model or paths[0], b_model or paths[1]
    pairs = possible_pairs(load_vocabulary(a_model), load_vocabulary(b_model))
    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    numbers = [StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups")]
    schema = StructType([rows.schema["kept"], *numbers, StructField("groups_sha256", StringType()),
                         StructField("links", ArrayType(IntegerType()))])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(load_vocabulary(a_model), load_vocabulary(b_model), pairs)
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield _align_batch(part, aligner)

    aligned = cut_lineage(rows.mapInArrow(align, schema), "alignments")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pairs), dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("links").flatten().to_numpy(), minlength=len(pairs))
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["pair", "n"])

    # at most one row per possible pair, whatever the number of documents
    counted = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(pairs), dtype=np.int64)
    counts[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    b_ids = pairs & 0xFFFFFFFF
    highest = np.zeros(b_ids.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(highest, b_ids, counts)
    best = counts == highest[b_ids]

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            flat = links.flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[flat], dtype=np.int64)])[ends]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, sums)],
                                             [*batch.schema.names[:-1], "n_best", "count_sum"])

    weighed = StructType([*aligned.schema.fields[:-1], StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return aligned.mapInArrow(weigh, weighed).select(
        "kept.*", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")

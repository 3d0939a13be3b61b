"""Byte-level BPE encoding and decoding with forced boundaries.

No merge can join two bytes that never stand side by side inside a token of
the vocabulary.  Where such a pair also ends a word, the text on either side
encodes the same with or without the other.  Texts are cut at all those
places, each distinct fragment is encoded once for a group of rows, and the
ids of a text's fragments are concatenated.  Special tokens are taken out
first, so no cut can fall inside one, and so are very long runs of white
space, which the word pattern can't match.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

RESULT = "doc_id long, n_tokens long, ids array<int>, decoded string"

#: Fragments of a text that are looked up at once.
FRAGMENTS = 100_000

#: Rows are encoded in groups of about this many bytes of text.
GROUP_BYTES = 4_000_000

#: Runs of more white-space characters than this are encoded on their own.
LONG_SPACE = 100_000

#: What the word pattern counts as white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: How byte-level models split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """Whether a text may be cut between two bytes: a table by left and right
    byte.  They are ASCII characters that no token has side by side and that
    never share a word.

    A word ends where letters, digits, white space and other characters meet;
    only white space may belong to what follows, and an apostrophe too.
    """
    kinds = {c: kind for kind in (string.ascii_letters, string.digits, " \n\t\r") for c in kind}
    left = [c for c in map(chr, range(0x21, 0x7F)) if c != "'"]
    cuts = np.zeros((256, 256), bool)
    for a in left:
        for b in [*left, "'", *" \n\t\r"]:
            cuts[ord(a), ord(b)] = kinds.get(a) != kinds.get(b)
    for token in tokens:
        pairs = np.frombuffer(token, np.uint8)
        cuts[pairs[:-1], pairs[1:]] = False
    return cuts


class Fragments(dict[bytes, list[int]]):
    """The ids of each distinct fragment, encoded when first asked for."""

    def __init__(self, model: tiktoken.Encoding):
        super().__init__()
        self.model = model

    def __missing__(self, fragment: bytes) -> list[int]:
        ids = self[fragment] = self.model.encode_ordinary(fragment.decode())
        return ids


class ForcedBoundaryEncoder:
    """Encodes and decodes texts as the byte-level BPE model in ``spec`` does.

    ``spec`` is the JSON text of a ``tokenizers`` file.  Its special tokens,
    where a text holds them, become single ids.
    """

    def __init__(self, spec: str, long_space: int = LONG_SPACE):
        config = json.loads(spec)
        model, words = config["model"], config["pre_tokenizer"]
        if config.get("normalizer") or words["type"] != "ByteLevel" or words["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError("a byte-level BPE vocabulary without normaliser or prefix space is needed")
        special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.model = tiktoken.Encoding("bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.special = special
        # Longest first, as where one special token begins another.
        self.specials = re.compile("(" + ("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)") + ")")
        # White space is one word up to its last character, which may belong to
        # what follows.
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.long_space = long_space
        self.long_spaces = re.compile(rf"([{SPACE}](?<![{SPACE}][{SPACE}])[{SPACE}]{{{long_space - 1},}}(?![^{SPACE}]))")
        self.cuts = certain_cuts(list(ranks))

    def encode_words(self, text: str, known: Fragments) -> Iterator[np.ndarray]:
        """Ids of a text without special tokens and long white space."""
        data = text.encode()
        codes = np.frombuffer(data, np.uint8)
        ends = np.append(np.flatnonzero(self.cuts[codes[:-1], codes[1:]]) + 1, len(data))
        begin = 0
        for first in range(0, len(ends), FRAGMENTS):
            part = ends[first : first + FRAGMENTS].tolist()
            fragments = map(data.__getitem__, map(slice, [begin, *part[:-1]], part))
            yield np.fromiter(chain.from_iterable(map(known.__getitem__, fragments)), np.uint32)
            begin = part[-1]

    def encode(self, text: str, known: Fragments | None = None) -> np.ndarray:
        """Ids of a text; ``known`` holds fragments that other texts share."""
        known = Fragments(self.model) if known is None else known
        ids = []
        for i, part in enumerate(self.specials.split(text)):
            if i % 2:
                ids.append(np.array([self.special[part]], np.uint32))
                continue
            for j, piece in enumerate(self.long_spaces.split(part) if len(part) > self.long_space else [part]):
                if j % 2:
                    ids.append(self.spaces.encode_to_numpy(piece))
                else:
                    ids += self.encode_words(piece, known)
        return np.concatenate(ids) if ids else np.empty(0, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode_bytes(ids.tolist()).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_path: str, decode: bool = True) -> DataFrame:
    """Token ids of each whole text, and the text they decode to.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers``
    library; its contents travel to the tasks.  Ids and decoded text equal
    that library's with ``add_special_tokens=False`` and
    ``skip_special_tokens=False``.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids``,
    ``decoded``, which is null without ``decode``.  Null and empty texts have
    no tokens and decode to an empty text.  Other columns are ignored; an empty
    table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryEncoder(spec.value)
        for batch in batches:
            rows = max(1, batch.num_rows * GROUP_BYTES // max(1, batch.nbytes))
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                known = Fragments(encoder.model)
                found = [encoder.encode(text or "", known) for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"].cast(pa.int64()),
                        "n_tokens": pa.array(np.diff(ends), pa.int64()),
                        "ids": pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32)),
                        "decoded": pa.array(map(encoder.decode, found), pa.string()) if decode else pa.nulls(len(found), pa.string()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(encode, RESULT)

"""Byte-level BPE encoding and decoding with the tokenizers library.

A text is cut by a split pattern, and each piece is encoded on its own.  The
library's model works on characters, so bytes are mapped to printable
characters first; decoding reverses that table.  Words repeat, so every Python
worker keeps the ids of words that it has met and asks the library only for
new ones.

Rows are handled one by one in Arrow batches: no shuffle, and a lost task is
simply run again.  A null text counts as empty and gives no ids.  Null or
repeated ``doc_id`` values pass through.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinicshift.llm.words import SLICE_BYTES

#: Contractions, letters, digits, other signs and white space, each with one leading blank.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words of which a worker keeps the ids; beyond, it starts afresh.
REMEMBERED_PARTS = 200_000


def read_ranks(path: str) -> bytes:
    """The rank file's content: lines of a base64 token and its id."""
    with open(path, "rb") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: visible Latin-1
    characters stand for themselves, the others for those from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def merges_of(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every pair of tokens that joins to a third, in order of the joint token's rank."""
    found = []
    for token, _ in sorted(ranks.items(), key=lambda item: item[1]):
        pairs = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        found += sorted(pairs, key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))
    return found


class Coder:
    """A worker's model, the ids of known pieces, and the bytes of each id."""

    def __init__(self, rank_file: bytes, pattern: str):
        import regex

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        character = byte_characters()
        spelt = lambda token: "".join(character[b] for b in token)
        self.model = Tokenizer(
            models.BPE(vocab={spelt(t): r for t, r in ranks.items()}, merges=[(spelt(a), spelt(b)) for a, b in merges_of(ranks)])
        )
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pattern = pattern
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        byte_of = {c: b for b, c in enumerate(character)}
        size = max(ranks.values()) + 1
        spelling = [bytes(byte_of[c] for c in self.model.id_to_token(i) or "") for i in range(size)]
        self.lengths = np.array([len(s) for s in spelling], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.pool = np.frombuffer(b"".join(spelling), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers in a row.

        The split pattern always cuts before a single blank, so the parts
        between blanks can be looked up one by one.  Where blanks follow one
        another it may keep them together; such a text is encoded as a whole.
        """
        whole = [text if "  " in text or self.pattern != SPLIT_PATTERN else None for text in texts]
        parts = [text.split(" ") if own is None else [own] for text, own in zip(texts, whole, strict=True)]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        new = list(set().union(*(p[1:] for p in parts)).difference(self.known))
        ids = self.learn([" " + part for part in new] + [p[0] for p in parts])
        self.known.update(zip(new, ids, strict=False))
        return [b"".join([first, *map(self.known.__getitem__, p[1:])]) for first, p in zip(ids[len(new) :], parts, strict=True)]

    def learn(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, from the library."""
        pieces = [piece for text in texts for piece in self.pieces(text)]
        groups = [pieces[i : i + 256] for i in range(0, len(pieces), 256)]
        coded = self.model.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        ids = np.array([i for group in coded for i in group.ids], np.int32)
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(text.encode()) for text in texts]), "right") * 4
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ids, one after another."""
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (np.cumsum(lengths) - lengths)
        return self.pool[np.repeat(shift, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def coder(rank_file: bytes, pattern: str) -> Coder:
    """The worker's own coder for a rank file, built once."""
    return Coder(rank_file, pattern)


def _spans(coded: Coder, ids: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(coded.lengths[ids])
    return character[ends - coded.lengths[ids]].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, offsets: bool = False) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` and, with ``offsets``, the
    characters [``starts``, ``ends``) that each token touches.

    A token that holds part of a character's bytes touches that character, so
    neighbouring spans overlap where a character is split.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = coder(shared.value, pattern)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").to_pylist()
            parts = [ids for at in range(0, len(texts), 64) for ids in coded.encode(texts[at : at + 64])]
            bounds = pa.array(np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32))
            columns = [batch.column(0), pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(parts), np.int32)))]
            if offsets:
                spans = [_spans(coded, np.frombuffer(p, np.int32), t) for p, t in zip(parts, texts, strict=True)]
                columns += [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([s[k] for s in spans]) if spans else [], pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "starts", "ends"][: len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", starts array<int>, ends array<int>" * offsets)


def decode(coded_docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for.

    ``decoded`` is binary, as ids cut from a longer text may begin or end
    within a character; ``readable`` turns it into text.  Null ids give null.
    """
    shared = coded_docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = coder(shared.value, pattern)
        for batch in batches:
            out = []
            lists = batch.column(1)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            row = 0
            while row < len(lists):
                end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES // 4, "right")) - 1)
                ids = flat[bounds[row] : bounds[end]]
                data = coded.decode(ids).tobytes()
                at = np.concatenate([[0], np.cumsum(coded.lengths[ids])])[bounds[row : end + 1] - bounds[row]]
                out += [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                row = end
            column = pa.array(out, pa.binary())
            if lists.null_count:
                column = pc.if_else(pc.is_valid(lists), column, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, column], names=["doc_id", "ids", "decoded"])

    kind = coded_docs.schema["doc_id"].dataType.simpleString()
    return coded_docs.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


@F.pandas_udf(StringType())
def readable(decoded):
    """Text of decoded bytes: a character cut off at the start or end is left
    out, any other invalid byte becomes U+FFFD."""

    def text(data: bytes | None) -> str | None:
        if data is None:
            return None
        while data and data[0] & 0xC0 == 0x80:
            data = data[1:]
        for back in range(1, min(4, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                if back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4):
                    data = data[:-back]
                break
            if lead < 0x80:
                break
        return data.decode("utf-8", "replace")

    return decoded.map(text)


def digests(coded_docs: DataFrame) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids (decimal,
    joined by commas) and of the decoded bytes."""
    return coded_docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

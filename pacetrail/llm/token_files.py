"""Token-id files: tokenized documents as Parquet lists, in ascending doc_id order.

Each file holds doc_id, n_tokens, start_in_file and ids.  Row groups and pages are small and
carry indexes, so a reader of a few documents, or of the counts alone, skips the rest; ids are
dictionary-encoded, which packs a vocabulary of 50,000 into 16 bits an id.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pacetrail.llm.text import whole

WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size": str(256 * 1024),
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1024 * 1024),
    "parquet.writer.version": "v2",
}
SCHEMA = "doc_id long, n_tokens long, start_in_file long, ids array<int>"
#: About so many bytes of text are encoded at a time.
SLICE_BYTES = 4 << 20
#: Longer pieces are not remembered.
LONGEST = 64
#: Pieces encoded in one call.
AT_ONCE = 2000

# Kinds of bytes.  What ASCII control characters and most characters beyond ASCII are is left open.
OPEN, BLANK, SPACE, LETTER, DIGIT, SIGN, QUOTE = range(7)
KINDS = np.full(256, OPEN, dtype=np.uint8)
KINDS[33:127] = SIGN
KINDS[[*b"\t\n\r"]] = SPACE
KINDS[[*b"0123456789"]] = DIGIT
KINDS[[*string.ascii_letters.encode()]] = LETTER
KINDS[ord(" ")], KINDS[ord("'")] = BLANK, QUOTE
#: First bytes of two-byte characters that are letters: Latin and Cyrillic ones, and also the signs for times and divided by.
LETTER_STARTS = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
#: Whether a token always ends between two bytes of these kinds; a quote may belong to the letters after it.
ENDS = np.zeros((7, 7), dtype=bool)
ENDS[LETTER, [BLANK, SPACE, DIGIT, SIGN, QUOTE]] = True
ENDS[DIGIT, [BLANK, SPACE, LETTER, SIGN, QUOTE]] = True
ENDS[SIGN, [BLANK, SPACE, LETTER, DIGIT]] = True
ENDS[QUOTE, [BLANK, SPACE, DIGIT]] = True
#: One word, number or run of signs, perhaps after a blank.
WORD = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")
#: Byte-level models write each byte as a visible character.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
AS_VISIBLE = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def token_ends(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text, as numbers of bytes before them, where a token surely ends.

    They are found by the rules of byte-level tokenizers: runs of letters, digits or signs are kept apart,
    and a blank belongs to what follows it.  Each part between two places has the same tokens alone.
    """
    kinds = KINDS[data]
    (at,) = np.nonzero(LETTER_STARTS[data[:-1]])
    at = at[(data[at] != 0xC3) | ((data[at + 1] != 0x97) & (data[at + 1] != 0xB7))]
    kinds[at] = kinds[at + 1] = LETTER
    ends = ENDS.ravel()[kinds[:-1] * 7 + kinds[1:]]
    solid = kinds >= LETTER
    ends[1:] |= solid[:-2] & (kinds[1:-1] == SPACE) & solid[2:]  # a single line break
    # Other characters end before a blank, unless they may be white space themselves.
    (at,) = np.nonzero((data[:-1] >= 128) & (kinds[:-1] == OPEN) & ((kinds[1:] == BLANK) | (kinds[1:] == SPACE)))
    two, three = data[at - 1], data[at - 2]
    ends[at[(two != 0xC2) & ((three < 0xE1) | (three > 0xE3))]] = True
    return np.flatnonzero(ends) + 1


def visible_word(piece: str) -> str | None:
    """A piece as byte-level models write it, or None if it may be more than one word."""
    if piece[:1] == " " and piece.isascii() and piece[1:].isalpha():
        return "Ġ" + piece[1:]
    return piece.encode().decode("latin-1").translate(AS_VISIBLE) if WORD.fullmatch(piece) else None


class PieceCache(dict):
    """Token ids of text pieces as little-endian 32-bit bytes.

    Up to ``limit`` short pieces are remembered, and as many from before: when the cache is full, pieces
    move on once they are met again, and those that are not are forgotten with the next filling.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 200_000):
        super().__init__()
        self.tokenizer, self.words, self.limit, self.earlier = tokenizer, tokenizer.model, limit, {}
        model = json.loads(tokenizer.to_str())
        rules = model["pre_tokenizer"] or {}
        self.cuts = rules.get("type") == "ByteLevel" and rules.get("use_regex", True) and not rules["add_prefix_space"] and not model["normalizer"]
        self.added = [token["content"] for token in model["added_tokens"]]

    def _learned(self, new: list[str]) -> dict[str, bytes]:
        """The ids of different pieces that are not in the cache."""
        found, others, split = {}, [], self.words.tokenize
        for piece in new:
            if piece in self.earlier:
                found[piece] = self.earlier[piece]
            elif self.cuts and piece not in self.added and (shown := visible_word(piece)):
                # A single word needs only the model, which takes half the time.
                found[piece] = array("I", [token.id for token in split(shown)]).tobytes()
            else:
                others.append(piece)
        for at in range(0, len(others), AT_ONCE):
            part = others[at : at + AT_ONCE]
            coded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            found.update((piece, array("I", own.ids).tobytes()) for piece, own in zip(part, coded))
        return found

    def _pieces(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """All texts cut into pieces, and the number of pieces before each text and in all."""
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
        first = offsets[0]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[first : offsets[-1]]
        offsets = offsets - first
        marks = np.zeros(len(data) + 1, dtype=bool)
        if self.cuts and len(data):
            marks[token_ends(data)] = True
            # An added token may hold any characters.
            for token in self.added:
                for row in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                    marks[offsets[row] : offsets[row + 1]] = False
        marks[offsets] = True
        bounds = np.flatnonzero(marks).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        return pieces, np.searchsorted(bounds, offsets)

    def encode_column(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, which hold no null, one after another, and the number of ids before each text and in all."""
        pieces, firsts = self._pieces(texts)
        coded = pieces.dictionary_encode()
        different, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if len(self) > self.limit:
            self.earlier = dict(self)
            self.clear()
        learned = self._learned([p for p in different if p not in self])
        own = [learned[p] if p in learned else self[p] for p in different]
        self.update((p, ids) for p, ids in learned.items() if len(p) <= LONGEST)

        sizes = np.fromiter(map(len, own), dtype=np.int64, count=len(own)) // 4
        ends = np.cumsum(sizes[which])
        ids = np.frombuffer(b"".join(own), dtype="<u4")
        shifts = (np.cumsum(sizes) - sizes)[which] - (ends - sizes[which])
        return ids[np.repeat(shifts, sizes[which]) + np.arange(ends[-1] if len(ends) else 0)], np.concatenate([[0], ends])[firsts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text."""
        ids, firsts = self.encode_column(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(firsts, firsts[1:])]


@lru_cache(maxsize=1)
def piece_cache(model: str) -> PieceCache:
    """One cache per Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return PieceCache(Tokenizer.from_str(model))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The documents of ``batch`` by about ``SLICE_BYTES`` of text, each of them whole."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(at, upto - at)
        at, done = upto, int(ends[upto - 1])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write every document's ids, followed by ``end_id``, to a new folder.

    docs needs doc_id and text; other columns are ignored.  Null and empty texts hold the end
    id alone, repeated rows are written as often as they come, null ids come first.  Texts are
    sorted before they are encoded, so each is encoded once and ids are never shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, start = piece_cache(model), 0
        for batch in batches:
            for part in slices(batch):
                ids, firsts = cache.encode_column(part.column("text").cast(pa.string()))
                values = np.insert(ids, firsts[1:], end_id).astype("<i4")
                bounds = firsts + np.arange(len(firsts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(start + bounds[:-1], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))],
                    names=["doc_id", "n_tokens", "start_in_file", "ids"])
                start += int(bounds[-1])

    ordered = docs.select("doc_id", whole("text").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.options(**WRITE_OPTIONS).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document; start counts the ids of all documents before it.

    The numbers in the files' names follow the order of the ids, so a file's first id comes after the
    counts of the files before it: one small row per file.
    """
    rows = spark.read.schema(SCHEMA).parquet(folder).withColumn("file", F.col("_metadata.file_name"))
    number = F.regexp_extract("name", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number, "name").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(F.col("file").alias("name")).agg(F.sum("n_tokens").alias("size"))
    files = files.select("name", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return rows.join(files, F.col("file") == F.col("name")).select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def token_digest(tokens: DataFrame) -> DataFrame:
    """doc_id, start and n_tokens, with the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<u4")).cast("B")
            offsets = lists.offsets.to_numpy() * 4
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Token ids in files from which any single token can be read without decoding its neighbours.

Frequent tokens have small ids.  An id is therefore cut into chunks of bits:
the first level holds the lowest chunk of every id, the next level a further
chunk of only those ids that are longer, and so on.  A bitmap beside each level
marks the ids that go on, and counts of its ones up to each 64-bit word (a rank
directory) tell where an id goes on in the next level.  The chunk widths are
chosen for each segment so that it becomes smallest.

A folder of token files has two Parquet tables.  ``segments`` holds runs of
whole documents with their ids in the form above, in ascending order of
``doc_id`` (documents without one come first and are not listed there);
``shards`` holds the position of the first token that each writing task has
written.  The position of every token follows from both.
"""

from __future__ import annotations

import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Tokens after which a segment is closed; a longer document still stays whole.
SEGMENT = 1 << 16
# Remembered words of a Python worker, about 170 bytes each.
REMEMBERED = 1 << 20

_SEGMENTS = "shard int, segment int, first long, n_tokens long, doc_ids array<long>, sizes array<long>, codes binary"
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# Parts of a text that byte-level tokenizers encode apart: a word with the white space
# before it, without the punctuation after it if that follows a plain letter or digit.
_PARTS = re.compile(rf"{_SPACE}*(?:[0-9A-Za-zÀ-ÖØ-öø-ɏ]+(?=[.,;:!?])|{_OTHER}+)|{_SPACE}+\Z")
# Parts that such a tokenizer takes as one word, so that its model can encode them at once.
_ONE_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+\Z")
# The letter by which the model knows each byte: printable ones stand for themselves, the others follow from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))


# One segment ------------------------------------------------------------------


def _chunk_widths(ids: np.ndarray) -> tuple[int, ...]:
    """Widths of the chunks, lowest first, that store these ids in the fewest bits."""
    length = np.maximum(np.frexp(ids.astype(np.float64))[1], 1)
    top = int(length.max())
    longer = len(ids) - np.cumsum(np.bincount(length))
    best: dict[int, tuple[float, tuple[int, ...]]] = {top: (0.0, ())}
    for done in range(top - 1, -1, -1):
        count = longer[done]
        best[done] = min(
            # A level that is not the last has one bit and half a bit of directory for each id.
            (count * (width + 1.5 * (done + width < top)) + best[done + width][0], (width, *best[done + width][1]))
            for width in range(1, top - done + 1)
        )
    return best[0][1]


def pack(ids: np.ndarray) -> bytes:
    """Ids below 2**32 as one block of bytes for ``TokenCodes``."""
    rest = np.asarray(ids, dtype="<u4")
    if not len(rest):
        return b""
    widths = _chunk_widths(rest)
    header, body = [len(widths)], []
    for level, width in enumerate(widths):
        header += [width, len(rest)]
        bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
        body.append(np.packbits(bits, bitorder="little").tobytes())
        rest = rest >> np.uint32(width) if width < 32 else rest[:0]
        if level < len(widths) - 1:
            goes_on = rest > 0
            words = np.zeros(-(-len(rest) // 64) * 8, np.uint8)
            marks = np.packbits(goes_on, bitorder="little")
            words[: len(marks)] = marks
            ones = np.bitwise_count(words.view("<u8")).astype("<u4")
            body += [words.tobytes(), (np.cumsum(ones, dtype="<u4") - ones).tobytes()]
            rest = rest[goes_on]
    return np.array(header, "<u4").tobytes() + b"".join(body) + bytes(8)


class TokenCodes:
    """Reads ids at any places of a block that ``pack`` made."""

    def __init__(self, block: bytes):
        self.levels, self.whole = [], []
        count = int(np.frombuffer(block, "<u4", 1)[0]) if block else 0
        header = np.frombuffer(block, "<u4", 2 * count, 4).tolist() if count else []
        at = 4 + 8 * count
        for level in range(count):
            width, size = header[2 * level : 2 * level + 2]
            n_bytes, n_words = -(-size * width // 8), -(-size // 64)
            # Eight bytes from any byte on; the block's last eight bytes are padding.
            codes = np.ndarray((n_bytes + 1,), "<u8", block, at, (1,))
            fields = np.frombuffer(block, np.uint8, n_bytes, at)
            at += n_bytes
            marks = before = None
            if level < count - 1:
                marks = np.frombuffer(block, "<u8", n_words, at)
                before = np.frombuffer(block, "<u4", n_words, at + 8 * n_words)
                at += 12 * n_words
            self.levels.append((width, codes, marks, before))
            self.whole.append((width, size, fields))

    def take(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places, in any order."""
        places = np.asarray(places, dtype=np.int64)
        out, rows, shift = np.zeros(len(places), np.uint64), slice(None), 0
        for width, codes, marks, before in self.levels:
            bit = places * width
            code = codes[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << width) - 1)
            out[rows] |= code << np.uint64(shift)
            if marks is None:
                break
            word, low = places >> 6, (places & 63).astype(np.uint64)
            here = marks[word]
            goes_on = here >> low & np.uint64(1) == 1
            lower = np.bitwise_count(here & (np.uint64(1) << low) - np.uint64(1))
            places = (before[word] + lower)[goes_on].astype(np.int64)
            rows = np.flatnonzero(goes_on) if isinstance(rows, slice) else rows[goes_on]
            shift += width
        return out.astype(np.uint32)

    def take_all(self) -> np.ndarray:
        """All ids in order, faster than by their places."""
        out, rows, shift = np.zeros(self.whole[0][1] if self.whole else 0, np.uint32), slice(None), 0
        for (width, size, fields), (_, _, marks, _) in zip(self.whole, self.levels, strict=True):
            bits = np.zeros((size, 32), np.uint8)
            bits[:, shift : shift + width] = np.unpackbits(fields, count=size * width, bitorder="little").reshape(size, width)
            out[rows] |= np.packbits(bits, bitorder="little").view("<u4")
            if marks is not None:
                goes_on = np.flatnonzero(np.unpackbits(marks.view(np.uint8), count=size, bitorder="little"))
                rows = goes_on if isinstance(rows, slice) else rows[goes_on]
            shift += width
        return out


# Texts to ids -----------------------------------------------------------------


class _WordIds(dict):
    """The ids of every part of a text, as 32-bit little-endian integers, encoded when first met."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        cut = self.tokenizer.pre_tokenizer
        self.model = None
        if (
            isinstance(cut, pre_tokenizers.ByteLevel)
            and cut.use_regex
            and not cut.add_prefix_space
            and self.tokenizer.normalizer is None
            and self.tokenizer.truncation is None
            and self.tokenizer.padding is None
            and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values())
        ):
            self.model = self.tokenizer.model

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if self.model and _ONE_WORD.match(part):
            found = [token.id for token in self.model.tokenize(charmap_decode(part.encode(), "strict", _BYTE_LETTERS)[0])]
        else:
            found = self.tokenizer.encode(part, add_special_tokens=False).ids
        ids = self[part] = array("I", found).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _PARTS.findall(text)))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> _WordIds:
    """Kept by a Python worker from task to task."""
    return _WordIds(tokenizer_json)


# Files --------------------------------------------------------------------------


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every text and write the ids in ascending order of ``doc_id`` to a new folder.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_json`` is the content of a byte-level tokenizer's file; its
    special tokens count as ordinary text.  ``end_id`` ends each document.  A
    null text is empty, a null ``doc_id`` comes first, and of repeated ids each
    row is a document of its own.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = _word_ids(tokenizer_json), np.uint32(end_id).tobytes()
        shard, segment, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, size = [], [], 0

        def close() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = (shard, segment, first, size, doc_ids, [len(p) // 4 for p in parts], pack(ids))
            return pd.DataFrame([row], columns=["shard", "segment", "first", "n_tokens", "doc_ids", "sizes", "codes"])

        for batch in batches:
            has_id = batch["has_id"].to_numpy()
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"].tolist(), batch["text"], strict=True)):
                if has_id[i]:
                    doc_ids.append(doc_id)
                parts.append(words.encode(text) + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT:
                    yield close()
                    segment, first = segment + 1, first + size
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield close()

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = ["has_id", "doc_id", F.xxhash64("text"), "text"]
    # Ranges are cut by a hash of the text as well, so that a repeated id can be split.
    ordered = rows.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    ordered.mapInPandas(segments, _SEGMENTS).write.parquet(f"{path}/segments")
    spark = docs.sparkSession
    sizes = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row for each task that wrote, however many tokens there are.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    starts.write.parquet(f"{path}/shards")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """All segments with ``start``, the position of their first token in the whole folder."""
    starts = spark.read.schema("shard int, shard_start long").parquet(f"{path}/shards")
    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    return segments.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: (doc_id, start, n_tokens, ids).

    ``start`` is the position of its first token, and ``ids`` holds 32-bit
    little-endian integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, doc_ids, sizes, codes in batch.itertuples(index=False, name=None):
                ends, unnamed = np.cumsum(sizes), len(sizes) - len(doc_ids)
                ids = TokenCodes(codes).take_all().tobytes()
                low = ends - sizes
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None] * unnamed + doc_ids.tolist(), "Int64"),
                        "start": start + low,
                        "n_tokens": sizes,
                        "ids": [ids[4 * a : 4 * b] for a, b in zip(low.tolist(), ends.tolist(), strict=True)],
                    }
                )

    columns = _segments(spark, path).select("start", "doc_ids", "sizes", "codes")
    return columns.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """The tokens at positions of the whole folder: (position, token), one row for each position that exists.

    ``positions`` has one column of integers; nulls and repeats are dropped.
    Only the segments that hold a wanted position are opened.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, places, codes in batch.itertuples(index=False, name=None):
                yield pd.DataFrame({"position": start + places, "token": TokenCodes(codes).take(places).astype(np.int64)})

    spark = positions.sparkSession
    wanted = positions.toDF("position").where("position is not null").distinct().withColumn("block", F.expr(f"position div {SEGMENT}"))
    segments = _segments(spark, path)
    blocks = F.explode(F.expr(f"sequence(start div {SEGMENT}, (start + n_tokens - 1) div {SEGMENT})")).alias("block")
    place = (F.col("position") - F.col("start")).alias("place")
    found = (
        wanted.join(segments.select("shard", "segment", "start", "n_tokens", blocks), "block")
        .select("shard", "segment", "n_tokens", place)
        .where("place >= 0 and place < n_tokens")
        # No more places than the segment has tokens.
        .groupBy("shard", "segment")
        .agg(F.collect_list("place").alias("places"))
    )
    opened = found.join(segments, ["shard", "segment"]).select("start", "places", "codes")
    return opened.mapInPandas(tokens, "position long, token long")

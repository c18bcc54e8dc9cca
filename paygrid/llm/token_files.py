"""Token ids in binary files that give any token without decoding a block.

Ids are stored as directly addressable codes. Each id is split into 8-bit
chunks, lowest first. Level 0 holds the first chunk of every id and a bitmap
that says which ids continue; level 1 holds the next chunk of those, and so
on. A directory of running bit counts per 512 bits turns a position in one
level into the position in the next, so token ``i`` is read with one lookup
per level.

File layout, all little-endian: ``TOKDAC01``, then unsigned 64-bit counts of
documents, tokens and levels; document ids (signed 64-bit); the running
number of tokens after each document; then per level its length, the chunks
padded to 8 bytes, the bitmap in 64-bit words and the directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root
from .encoding import encoder
from .tables import stored, texts

MAGIC = b"TOKDAC01"
WORDS_PER_COUNT = 8  # 64-bit words per directory entry
FILE_TOKENS = 2_000_000
END_ID = 0
FILES = "part int, file_no int, path string, first_doc long, n_docs long, n_tokens long"


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level: chunks (uint8), continuation bitmap (uint64) and its running counts."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        words = np.zeros(-(-len(rest) // 64) * 8, np.uint8)
        bits = np.packbits(more, bitorder="little")
        words[:len(bits)] = bits
        bitmap = words.view("<u8")
        held = np.add.reduceat(np.bitwise_count(bitmap).astype(np.uint64),
                               np.arange(0, len(bitmap), WORDS_PER_COUNT)) if len(bitmap) else []
        counts = np.concatenate([[0], np.cumsum(held)]).astype("<u8")
        levels.append(((rest & 255).astype(np.uint8), bitmap, counts))
        rest = rest[more] >> 8
    return levels


def to_bytes(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's content for documents of the given sizes, whose ids follow each other."""
    levels = encode_levels(ids)
    head = np.array([len(doc_ids), len(ids), len(levels)], "<u8")
    parts = [MAGIC, head.tobytes(), np.asarray(doc_ids, "<i8").tobytes(),
             np.cumsum(sizes).astype("<u8").tobytes()]
    for chunk, bitmap, counts in levels:
        parts += [np.array([len(chunk)], "<u8").tobytes(), chunk.tobytes(),
                  bytes(-len(chunk) % 8), bitmap.tobytes(), counts.tobytes()]
    return b"".join(parts)


class TokenFile:
    """Reads one file's bytes (or a memory map of it) by position."""

    def __init__(self, data: bytes):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        n_docs, self.n_tokens, n_levels = (int(x) for x in np.frombuffer(data, "<u8", 3, 8))
        at = 32
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, at)
        self.ends = np.frombuffer(data, "<u8", n_docs, at + 8 * n_docs).astype(np.int64)
        at += 16 * n_docs
        self.levels = []
        for _ in range(n_levels):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            words = -(-n // 64)
            chunk = np.frombuffer(data, np.uint8, n, at + 8)
            at += 8 + n + -n % 8
            bitmap = np.frombuffer(data, "<u8", words, at)
            entries = -(-words // WORDS_PER_COUNT) + 1
            counts = np.frombuffer(data, "<u8", entries, at + 8 * words)
            at += 8 * (words + entries)
            self.levels.append((chunk, bitmap, counts))

    def token(self, i: int) -> int:
        """Token ``i`` of the file, by one lookup per level."""
        value = 0
        for level, (chunk, bitmap, counts) in enumerate(self.levels):
            value |= int(chunk[i]) << (8 * level)
            word, bit = divmod(i, 64)
            if not int(bitmap[word]) >> bit & 1:
                break
            entry = word // WORDS_PER_COUNT
            full = bitmap[entry * WORDS_PER_COUNT:word]
            below = int(bitmap[word]) & ((1 << bit) - 1)
            i = int(counts[entry]) + int(np.bitwise_count(full).sum()) + below.bit_count()
        return value

    def tokens(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Tokens from ``start`` up to ``end``, read level by level."""
        end = self.n_tokens if end is None else end
        out = np.zeros(max(0, end - start), np.uint32)
        where = np.arange(len(out))
        for level, (chunk, bitmap, counts) in enumerate(self.levels):
            if not len(where):
                break
            out[where] |= chunk[start:end].astype(np.uint32) << np.uint32(8 * level)
            first = start // 64
            words = bitmap[first:-(-end // 64)]
            bits = np.unpackbits(words.view(np.uint8), bitorder="little")
            entry = first // WORDS_PER_COUNT
            ahead = int(counts[entry]) + int(
                np.bitwise_count(bitmap[entry * WORDS_PER_COUNT:first]).sum())
            skip = start - 64 * first
            more = bits[skip:skip + end - start].astype(bool)
            start = ahead + int(bits[:skip].sum())
            where = where[more]
            end = start + len(where)
        return out


def write_token_files(docs: DataFrame, vocabulary: str, folder: str | None = None,
                      end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write all documents in ascending doc_id order and return the list of files.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Columns other than doc_id and text are not read. Every attempt of a task
    writes files of its own names, and only the files of the attempts that
    finished are listed, so lost executors and retries leave no double rows.
    ``folder`` is a URI on storage all executors share, by default a new
    folder below ``spark.checkpoint.dir``. Files hold about ``file_tokens``
    tokens, so memory does not grow with the input.
    """
    folder = folder or f"{work_root(docs.sparkSession)}/paygrid-llm/tokens-{uuid4().hex}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        doc_ids, held, count, file_no, part = [], [], 0, 0, -1

        def flush() -> pd.DataFrame:
            name = f"{uuid4().hex}.tokens"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(to_bytes(doc_ids, [len(x) for x in held], np.concatenate(held)))
            return pd.DataFrame([(part, file_no, f"{folder}/{name}", doc_ids[0], len(held), count)],
                                columns=[c.split()[0] for c in FILES.split(", ")])

        for batch in batches:
            part = batch["part"].iloc[0] if len(batch) else part
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"].tolist())):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                count += len(held[-1])
                if count >= file_tokens:
                    yield flush()
                    doc_ids, held, count, file_no = [], [], 0, file_no + 1
        if held:
            yield flush()

    ordered = (texts(docs).repartitionByRange("doc_id").withColumn("part", F.spark_partition_id())
               .sortWithinPartitions("doc_id"))
    files = stored(ordered.mapInPandas(write, FILES), "token-files")
    # One row per file, about two million tokens each, so one task can add them up.
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers) of every document in the listed files."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["first_token"]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name) as source:
                    file = TokenFile(source.read())
                starts = np.concatenate([[0], file.ends[:-1]])
                ids = file.tokens().astype("<u4")
                yield pd.DataFrame({
                    "doc_id": file.doc_ids, "start": first + starts, "n_tokens": file.ends - starts,
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, file.ends)]})

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")

"""Token ids of documents in seekable zstandard files.

Every document is one independent zstandard frame of little-endian unsigned
32-bit ids. After the frames follow two skippable frames that any decoder
passes over: the ids of the documents, and the seek table of the zstandard
seekable format (compressed size, size and checksum of each frame). A reader
takes the tables from the end of a file and then reads and decompresses only
the frames of the documents it wants.

Defined results: a null text is an empty one, whose only id is the end id; a
null ``doc_id`` sorts first and reads back as null; repeated rows are stored
each; an empty table gives no files and no rows. The smallest 64-bit integer
can't be a ``doc_id``, as it stands for null.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.files import create, new_file, open_input
from rebuy.llm.tables import saved
from rebuy.llm.words import text_bytes, word_spans

#: Formats from the zstandard specification: skippable frames and the footer of a seek table.
SEEK_MAGIC, IDS_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
NULL_ID = -(2**63)
#: Words whose ids a worker remembers at a time.
CACHED_WORDS = 1_500_000
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

MANIFEST = "part int, file string, documents long, tokens long"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts, by word where the tokenizer treats every word alike wherever it stands."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[int, bytes] = {}
        sample = "Ab's  CD,\n e1\t\x0bxY. ab's \r\x0c(cd),"
        # Words are told apart without the case of A-Z, so the tokenizer has to drop it too.
        normalizer = self.tokenizer.normalizer
        self.by_word = (
            normalizer is not None
            and normalizer.normalize_str(ascii_uppercase) == normalizer.normalize_str(ascii_lowercase)
            and self._ids([sample]) == [b"".join(self._ids(sample.lower().split()))]
        )
        # Added tokens are found before the text is normalised, so their case counts and they may span words.
        added = sorted(t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.content)
        self.added = "|".join(map(re.escape, added))
        self.opening = os.path.commonprefix([t.lower() for t in added])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text as bytes."""
        if not self.by_word:
            return self._ids(texts.fill_null("").to_pylist())
        # Few texts hold what all added tokens begin with, which is quick to look for.
        if self.added and pc.any(pc.match_substring(texts, self.opening, ignore_case=self.opening.upper() != self.opening)).as_py():
            marked = pc.match_substring_regex(texts, self.added, ignore_case=True).fill_null(False)
            if pc.any(marked).as_py():
                plain, special = iter(self._by_word(texts.filter(pc.invert(marked)))), iter(self._ids(texts.filter(marked).to_pylist()))
                return [next(special if m else plain) for m in marked.to_pylist()]
        return self._by_word(texts)

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        hashes, starts, ends, counts = word_spans(texts)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        keys, data = distinct.tolist(), text_bytes(texts)[0]
        new = [(h, i) for h, i in zip(keys, first.tolist(), strict=True) if h not in self.words]
        spelled = [data[starts[i] : ends[i]].tobytes().decode() for _, i in new]
        self.words.update(zip((h for h, _ in new), self._ids(spelled), strict=True))
        known = [self.words[h] for h in keys]
        ids, lengths = np.frombuffer(b"".join(known), dtype="<u4"), np.array([len(k) // 4 for k in known], dtype=np.int64)
        many, stops = lengths[word], np.cumsum(lengths[word])
        ids = ids[np.arange(many.sum()) + np.repeat((np.cumsum(lengths) - lengths)[word] - stops + many, many)]
        ends_of_texts = np.append(0, stops)[np.cumsum(counts)].tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *ends_of_texts], ends_of_texts, strict=False)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _write(folder: str, tokenizer: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One file with all documents of the partition, in their order."""
    encoder, compressor, end = _encoder(tokenizer), zstandard.ZstdCompressor(level=1), struct.pack("<I", end_id)
    file, out, part, ids, entries, tokens = "", None, None, [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            if out is None:
                file, part = new_file(folder, ".tokens.zst"), rows["part"][0].as_py()
                out = create(file)
            for doc_id, payload in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"]), strict=True):
                payload += end
                frame = compressor.compress(payload)
                out.write(frame)
                ids.append(NULL_ID if doc_id is None else doc_id)
                entries.append((len(frame), len(payload), xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF))
                tokens += len(payload) // 4
    if out is not None:
        names, table = np.array(ids, dtype="<i8").tobytes(), np.array(entries, dtype=_ENTRY).tobytes()
        out.write(struct.pack("<II", IDS_MAGIC, len(names)) + names)
        out.write(struct.pack("<II", SEEK_MAGIC, len(table) + 9) + table + struct.pack("<IBI", len(entries), 0x80, FOOTER_MAGIC))
        out.close()
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([file]), pa.array([len(ids)]), pa.array([tokens])], names=["part", "file", "documents", "tokens"])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files of ``folder`` and return their manifest.

    Files follow each other in ascending order of ``doc_id``, as their
    documents do. ``end_id`` ends every document. One row per file: part,
    file, documents, tokens, and start, the ids in all files before it.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    manifest = saved(ordered.mapInArrow(partial(_write, folder, tokenizer, end_id), MANIFEST), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        self.input, self.path = open_input(path), path
        size = self.input.size()
        frames, _, magic = struct.unpack("<IBI", self.input.read_at(9, size - 9))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"{path} doesn't end with a seek table")
        table_at = size - 9 - frames * _ENTRY.itemsize
        self.entries = np.frombuffer(self.input.read_at(frames * _ENTRY.itemsize, table_at), dtype=_ENTRY)
        self.doc_ids = np.frombuffer(self.input.read_at(8 * frames, table_at - 8 - 8 * frames), dtype="<i8")
        self.offsets = np.cumsum(self.entries["stored"], dtype=np.int64) - self.entries["stored"]
        self.starts = (np.cumsum(self.entries["size"], dtype=np.int64) - self.entries["size"]) // 4

    def payload(self, i: int) -> bytes:
        """The bytes of the ids of document number ``i``, checked."""
        stored, size, checksum = self.entries[i].tolist()
        data = zstandard.ZstdDecompressor().decompress(self.input.read_at(stored, int(self.offsets[i])), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {i} of {self.path} is damaged")
        return data

    def tokens(self, doc_id: int) -> np.ndarray:
        """The ids of the first document with this ``doc_id``."""
        found = np.flatnonzero(self.doc_ids == doc_id)
        if not len(found):
            raise KeyError(doc_id)
        return np.frombuffer(self.payload(int(found[0])), dtype="<u4")


def _read(digest: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
            source = TokenFile(path)
            for low in range(0, len(source.entries), 1000):
                part = range(low, min(low + 1000, len(source.entries)))
                payloads = [source.payload(i) for i in part]
                doc_ids = source.doc_ids[low : low + 1000]
                columns = [
                    pa.array(doc_ids, pa.int64(), mask=doc_ids == NULL_ID),
                    pa.array(source.starts[low : low + 1000] + start, pa.int64()),
                    pa.array([len(p) // 4 for p in payloads], pa.int64()),
                    pa.array([zlib.crc32(p) for p in payloads], pa.int64())
                    if digest
                    else pa.array([np.frombuffer(p, dtype="<u4").astype(np.int32) for p in payloads], pa.list_(pa.int32())),
                ]
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"])


def read_tokens(manifest: DataFrame, digest: bool = False) -> DataFrame:
    """The documents of the files in a manifest: doc_id, start, n_tokens and ids, or with ``digest`` their CRC-32."""
    files = manifest.select("file", "start")
    files = files.repartition(max(1, files.count()), "file")
    last = "ids_crc32 long" if digest else "ids array<int>"
    return files.mapInArrow(partial(_read, digest), f"doc_id long, start long, n_tokens long, {last}")

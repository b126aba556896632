"""Token ids in grammar-compressed files with random access.

Texts are encoded in the order of their ids and cut into blocks of about a million token ids. Each block
is compressed by Re-Pair: frequent pairs of neighbouring symbols are replaced by a new symbol, again
and again, until no pair comes twice. A block stores its last sequence, the two symbols of each rule
and how many ids each rule expands to. The sum of those lengths finds any place in a block, so one
document is decoded without the rest.

The files are Parquet, one row for each block, with these columns: ``part`` and ``part_start`` (the task
that wrote the block, in order of the ids, and the number of token ids before the block in that part),
``n_ids``, ``doc_ids``, ``doc_lengths``, ``rules`` (pairs of 32-bit little-endian symbols, of which the
first stands for the id ``first_rule``), ``rule_lengths`` and ``sequence``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxatlas.llm.frames import in_chunks, limit_batches
from rxatlas.session import fresh_output_dir

END = 2
BLOCK_IDS = 1 << 20
#: Pairs that make up one in FIRST of a block's symbols are replaced first, and then those that are RARER times less frequent, down to two.
FIRST, RARER = 2048, 8
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text and ids, about, that a process remembers of encoded pieces, and bytes of text that are encoded at once.
REMEMBERED, CHUNK = 1 << 25, 1 << 21
#: New pieces that are encoded in one string, at most.
TOGETHER = 100
#: Kinds of bytes in UTF-8: ASCII letters and digits, punctuation marks, other ASCII but white space, and bytes that go on with a character.
_WORD, _MARK, _OTHER, _MORE = 1, 2, 4, 8
_KINDS = np.array([
    _WORD if chr(b).isascii() and chr(b).isalnum() else _MARK if 33 <= b <= 126 else _MORE if 128 <= b < 192 else 0 if b > 127 or chr(b).isspace() else _OTHER
    for b in range(256)
], np.uint8)


def piece_starts(raw: np.ndarray) -> np.ndarray:
    """Whether a text in UTF-8 can be cut before each byte: at a mark after a Latin letter or digit, and at a space or line end after other than white space."""
    kind = _KINDS[raw]
    starts = np.zeros(len(raw), dtype=bool)
    starts[1:] = (kind[1:] == _MARK) & (kind[:-1] == _WORD)
    blank = (raw == 32) | (raw == 10)
    starts[1:] |= blank[1:] & (kind[:-1] & (_WORD | _MARK | _OTHER) > 0)
    # the character before is not ASCII, so its last two bytes are looked at
    at = np.flatnonzero((kind[1:-1] == _MORE) & (blank[2:] | (kind[2:] == _MARK))) + 2
    lead, last = raw[at - 2], raw[at - 1]
    letter = (lead >= 0xC3) & (lead <= 0xC9) & ((lead < 0xC9) | (last <= 0x8F)) & ((lead > 0xC3) | (last != 0x97) & (last != 0xB7))
    white = np.isin(lead, [0xC2, 0x80, 0x81, 0x9A])  # these have all white space, and few other characters
    starts[at] = np.where(blank[at], ~white, letter)
    return starts


def in_a_row(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text ends."""
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")
    return np.frombuffer(whole[0].as_buffer(), np.uint8), np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64)


def sliced(raw: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The texts that begin at these places and go on to the next."""
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int32)), pa.py_buffer(raw))


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer that splits off punctuation and puts a space with the word after it.

    Such a tokenizer gives the same ids if a text is cut between a letter and a punctuation mark, and before a space or line end that
    follows something else than white space. Most of the pieces come again and again. So each different piece is encoded
    once, and numpy puts the ids of a text together.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.widths = np.zeros(self.vocabulary, dtype=np.int64)  # bytes of each id's text
        for token, at in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.widths[at] = len(token)
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(names) or r"[^\x00-\x{10FFFF}]"  # what a special token is made of must not be cut
        self.forget()

    def forget(self) -> None:
        self.pieces, self.ends, self.ids = pa.array([], pa.string()), np.zeros(1, np.int64), np.array([], "<u4")

    def direct(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has, without cutting any."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.array(list(chain.from_iterable(found)), "<u4"), np.array([len(f) for f in found], dtype=np.int64)

    def each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has. Neighbours that could be cut apart again are encoded in one string."""
        raw, ends = in_a_row(pieces)
        starts = np.concatenate([[0], ends[:-1]])
        together = sliced(raw, starts[~piece_starts(raw)[starts] | (np.arange(len(starts)) % TOGETHER == 0)])
        if pc.any(pc.match_substring_regex(together, self.special)).as_py():  # made up of several pieces
            return self.direct(pieces)
        ids, _ = self.direct(together)
        return ids, np.diff(np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1, prepend=0)

    def places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of some different pieces is remembered; new ones are encoded first."""
        if self.pieces.nbytes + self.ids.nbytes > REMEMBERED:
            self.forget()
        found = pc.index_in(self.pieces, value_set=pieces)  # a table of the fewer pieces takes less time
        at = np.full(len(pieces), -1)
        at[np.asarray(found.drop_null())] = np.flatnonzero(found.is_valid())
        missing = at < 0
        if missing.any():
            at[missing] = np.arange(len(self.pieces), len(self.pieces) + missing.sum())
            new = pieces.filter(pa.array(missing))
            ids, sizes = self.each(new)
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.ends, self.ids = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)]), np.concatenate([self.ids, ids])
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has. A null text has none."""
        texts = pc.fill_null(texts, "")
        whole = np.asarray(pc.match_substring_regex(texts, self.special))
        if whole.any():
            sizes = np.zeros(len(texts), dtype=np.int64)
            plain, direct = self.encode(texts.filter(pa.array(~whole))), self.direct(texts.filter(pa.array(whole)))
            sizes[~whole], sizes[whole] = plain[1], direct[1]
            out, special = np.empty(int(sizes.sum()), "<u4"), np.repeat(whole, sizes)
            out[~special], out[special] = plain[0], direct[0]
            return out, sizes
        raw, upto = in_a_row(texts)
        cut = np.append(piece_starts(raw), True)
        cut[0], cut[upto] = True, True
        starts = np.flatnonzero(cut[:-1])
        coded = pc.dictionary_encode(sliced(raw, starts))
        piece = self.places(coded.dictionary)[np.asarray(coded.indices)]
        first, size = self.ends[piece], self.ends[piece + 1] - self.ends[piece]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(first - before[:-1], size) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, upto)], prepend=0)


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def overlapping(place: np.ndarray, doubled: np.ndarray) -> np.ndarray:
    """Which pairs, by ascending place, overlap the one before: every second one of a run of the same symbol."""
    at = np.flatnonzero(doubled)
    run = np.flatnonzero(np.diff(place[at], prepend=-2) != 1)
    out = np.zeros(len(place), dtype=bool)
    out[at] = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 1
    return out


def repair(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair ``ids``: the last sequence, and the two symbols that each new symbol from ``first_rule`` on stands for.

    At the end no pair of neighbours comes twice. A round replaces many pairs at once: where two overlap, the more frequent one goes first.
    Rounds begin with frequent pairs, and turn to ``RARER`` times less frequent ones when none is left. Until then, only
    pairs beside new symbols and those that were frequent before are counted again.
    """
    sequence, rules, top = ids.astype(np.uint32), [np.empty((0, 2), dtype=np.int64)], first_rule
    least = max(2, len(ids) // FIRST)
    place, ranks = np.arange(len(sequence) - 1), np.zeros(len(sequence) + 1, dtype=np.int32)
    while True:
        every = len(place) == len(sequence) - 1
        left, right = (sequence[:-1], sequence[1:]) if every else (sequence[place], sequence[place + 1])
        pairs = left.astype(np.uint64) << np.uint64(32) | right
        bits = min(20, max(1, (4 * len(place) // least).bit_length()))
        slot = (pairs * _MIX >> np.uint64(64 - bits)).view(np.int64)
        maybe = np.flatnonzero((np.bincount(slot) >= least)[slot])  # most rare pairs need no sorting
        place, pairs = place[maybe], pairs[maybe]
        over = overlapping(place, sequence[place] == sequence[place + 1])
        spare, place, pairs = place[over], place[~over], pairs[~over]
        order = np.argsort(pairs)
        ordered = pairs[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= least)
        if not len(often):
            if least == 2:
                return sequence, np.concatenate(rules)
            least, place = max(2, least // RARER), np.arange(len(sequence) - 1)
            continue
        often = often[np.argsort(counts[often], kind="stable")]
        rank = np.zeros(len(counts), dtype=np.int32)
        rank[often] = np.arange(1, len(often) + 1)
        mine = np.empty(len(place), dtype=np.int32)
        mine[order] = np.repeat(rank, counts)
        ranks[place + 1] = mine  # of the pair that begins one place before
        wins = (mine > ranks[place]) & (mine > ranks[place + 2])
        ranks[place + 1] = 0
        good = np.bincount(mine[wins], minlength=len(often) + 1) >= 2
        wins &= good[mine]
        at, symbol = place[wins], top - 1 + np.cumsum(good)
        found = ordered[starts[often[good[1:]]]]
        rules.append(np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.int64))
        sequence[at] = symbol[mine[wins]]
        again, top = np.concatenate([place[mine > 0], spare, at, np.maximum(at, 1) - 1]), top + len(found)
        if len(again) < len(sequence) // 64:  # copying what lies between takes less time than marking every symbol
            place = np.setdiff1d(again, at + 1)
            place -= np.searchsorted(at, place)  # as many symbols before it are taken out
            sequence = np.concatenate([sequence[a:b] for a, b in zip([0, *(at + 2).tolist()], [*(at + 1).tolist(), None])])
        else:
            marked, keep = np.zeros(len(sequence), dtype=bool), np.ones(len(sequence), dtype=bool)
            marked[again], keep[at + 1] = True, False
            sequence, place = sequence[keep], np.flatnonzero(marked[keep])
        place = place[: np.searchsorted(place, len(sequence) - 1)]


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to."""
    out = np.ones(len(rules) + 1, dtype=np.int64)  # the last is the length of an id
    latest, done = np.maximum.accumulate(rules.max(axis=1, initial=0)), 0
    while done < len(rules):  # all rules at once that stand on those before
        upto = int(np.searchsorted(latest, first_rule + done))
        parts = rules[done:upto] - first_rule
        out[done:upto] = out[np.where(parts < 0, len(rules), parts)].sum(axis=1)
        done = upto
    return out[:-1]


class Block:
    """One stored block, of which any run of ids can be decoded."""

    def __init__(self, first_rule: int, rules: bytes, lengths: bytes, sequence: bytes):
        self.first = first_rule
        self.rules = np.frombuffer(rules, "<u4").reshape(-1, 2).astype(np.int64)
        self.sequence = np.frombuffer(sequence, "<u4").astype(np.int64)
        sizes = np.frombuffer(lengths, "<u4").astype(np.int64)
        size = lambda symbols: np.append(sizes, 1)[np.where(symbols >= first_rule, symbols - first_rule, len(sizes))]
        self.sizes, self.left = size(self.sequence), size(self.rules[:, 0])
        self.ends = np.cumsum(self.sizes)

    def decode(self, start: int, length: int) -> np.ndarray:
        """Ids from place ``start`` on; rules are replaced by their two symbols until only ids are left."""
        if length <= 0:
            return np.array([], dtype="<u4")
        a, b = np.searchsorted(self.ends, [start, start + length - 1], side="right")
        symbols, at = self.sequence[a : b + 1], self.ends[a : b + 1] - self.sizes[a : b + 1] - start
        out = np.empty(length, dtype="<u4")
        while len(symbols):
            ruled = symbols >= self.first
            plain = ~ruled
            out[at[plain]] = symbols[plain]
            rule, at = symbols[ruled] - self.first, at[ruled]
            middle = at + self.left[rule]
            left, right = middle > 0, middle < length  # what lies in the run at all
            symbols = np.concatenate([self.rules[rule[left], 0], self.rules[rule[right], 1]])
            at = np.concatenate([at[left], middle[right]])
        return out


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = END, block_ids: int = BLOCK_IDS,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode the texts in ascending order of ``doc_id`` and write them to ``path`` in blocks.

    Each text is followed by the id ``end``; a null text is an empty one. Rows without an id come first,
    and rows that repeat one are ordered by the hash of their text. A document is not cut, so a block
    holds at least one. An empty table writes no blocks.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"part long, part_start long, n_ids long, doc_ids array<{kind}>, doc_lengths array<long>, "
        "first_rule long, rules binary, rule_lengths binary, sequence binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        first = max(work.vocabulary, end + 1)
        ids, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            whole = np.concatenate(parts)
            sequence, rules = repair(whole, first)
            row = {
                "part": part, "part_start": before, "n_ids": len(whole), "doc_ids": ids, "doc_lengths": [len(p) for p in parts],
                "first_rule": first, "rules": rules.astype("<u4").tobytes(),
                "rule_lengths": rule_lengths(rules, first).astype("<u4").tobytes(), "sequence": sequence.astype("<u4").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=to_arrow_schema(schema))

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, some in in_chunks(batch.column(1), CHUNK):
                found, sizes = work.encode(some)
                ends = np.cumsum(sizes)
                for key, text in zip(keys[at:], np.split(found, ends[:-1])):
                    ids.append(key)
                    parts.append(np.append(text, np.uint32(end)))
                    size += len(parts[-1])
                    if size >= block_ids:
                        yield block()
                        before, ids, parts, size = before + size, [], [], 0
        if parts:
            yield block()

    rows.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (32-bit little-endian) of each document."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = StructType.fromDDL(f"doc_id {kind}, start long, n_tokens long, ids binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = batch.slice(row, 1).to_pylist()[0]
                whole = Block(r["first_rule"], r["rules"], r["rule_lengths"], r["sequence"]).decode(0, r["n_ids"])
                ends = np.cumsum(r["doc_lengths"])
                starts = ends - r["doc_lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": r["doc_ids"], "start": starts + r["before"] + r["part_start"], "n_tokens": r["doc_lengths"],
                    "ids": [whole[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())],
                }, schema=to_arrow_schema(schema))

    placed = blocks.join(F.broadcast(starts), "part")  # a row for each task that wrote
    return placed.mapInArrow(run, schema)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_and_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new folder in the shared one, and list them as read back from there."""
    spark = docs.sparkSession
    path = fresh_output_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer or tokenizer_file())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the compressed files."""
    return store_and_index(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

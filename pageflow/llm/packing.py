"""Packing token sequences by minimum bin slack.

Documents are tokenised and cut at the sequence length. Each sequence then
starts with the longest piece left, and a subset-sum over the lengths still
available, kept as the bits of one integer, finds the fullest combination
that fits behind it. The pieces of that combination are taken out, and the
next sequence begins.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pageflow.llm.tables import Workspace, gathered, read_table

CAPACITY = 4096
#: Pieces packed together in one task. Each group leaves at most a few sequences unfilled.
GROUP_PIECES = 20_000
#: Words handed to the tokenizer's model together.
WORDS_TOGETHER = 10_000
#: Words and their ids that a worker keeps from one batch to the next, at most.
KNOWN_BYTES = 48 << 20
#: Stretches whose letters are composed already and whose lower case has one letter for each.
LATIN = "^[!-~\u00a1-\u00ac\u00ae-\u012f\u0131-\u017f]+$"
#: Text encoded together. The more there is, the more of its words recur.
TEXT_BYTES = 9 << 20


class StretchEncoder:
    """Token ids of stretches of text without white space.

    For lower-casing tokenizers that never join text across white space and mark each word's last token.
    Stretches of Latin letters are lower-cased and split into words together, and the tokenizer's model then
    encodes each word that is not known yet. Any other stretch passes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.whole.encode_special_tokens = True  # their names in a text are ordinary text
        # Only this part of the file is parsed again; its vocabulary is large.
        splitter = tokenizer_json.split('"pre_tokenizer":', 1)[1].lstrip()
        pattern = json.JSONDecoder().raw_decode(splitter)[0]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(f"\\n|{pattern}").findall
        self.words = Tokenizer(self.whole.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit(" "),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.words.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def encode_words(self, words: pa.StringArray) -> tuple[pa.LargeListArray, np.ndarray]:
        """Lists of ids, and the place of each word's list among them.

        Words are lower-case and different, each of them one match of the split pattern.
        """
        place = pc.fill_null(pc.index_in(words, self.known_words), -1).to_numpy().astype(np.int64)
        is_new = place < 0
        new = words.filter(pa.array(is_new))
        parts = [np.array(self.words.encode_batch_fast([" ".join(new[i:i + WORDS_TOGETHER].to_pylist())])[0].ids, "<u4")
                 for i in range(0, len(new), WORDS_TOGETHER)]
        ids = np.concatenate([np.empty(0, "<u4"), *parts])
        new_ids = pa.LargeListArray.from_arrays(np.append(0, np.flatnonzero(self.ends_word[ids]) + 1), ids)
        place[is_new] = len(self.known_words) + np.arange(len(new))
        lists = pa.concat_arrays([self.known_ids, new_ids])
        self.known_words, self.known_ids = pa.concat_arrays([self.known_words, new]), lists
        if self.known_words.nbytes + lists.nbytes > KNOWN_BYTES:
            self.forget()
        return lists, place

    def forget(self) -> None:
        self.known_words, self.known_ids = pa.array([], pa.string()), pa.array([], pa.large_list(pa.uint32()))

    def encode(self, stretches: pa.StringArray) -> tuple[pa.LargeListArray, np.ndarray]:
        """Lists of ids, and the place of each stretch's list among them."""
        is_latin = pc.match_substring_regex(stretches, LATIN)
        latin = pc.utf8_lower(stretches.filter(is_latin)).dictionary_encode()
        # A line for each stretch, so that line breaks among the words tell where stretches end.
        lines = "\n".join([*latin.dictionary.to_pylist(), ""])
        words = pa.array(self.split(lines), pa.string()).dictionary_encode()
        order = words.indices.to_numpy()
        is_word = order != pc.index(words.dictionary, "\n").as_py()
        known, place = self.encode_words(words.dictionary)
        ids = known.take(pa.array(place[order[is_word]]))
        ends = ids.offsets.to_numpy()[np.append(0, np.cumsum(is_word)[~is_word])]
        others = [self.whole.encode(stretch, add_special_tokens=False).ids
                  for stretch in stretches.filter(pc.invert(is_latin)).to_pylist()]
        lists = pa.concat_arrays([pa.LargeListArray.from_arrays(ends, ids.values),
                                  pa.array(others, pa.large_list(pa.uint32()))])
        place = np.empty(len(stretches), np.int64)
        chosen = is_latin.to_numpy(zero_copy_only=False)
        place[chosen] = latin.indices.to_numpy()
        place[~chosen] = len(latin.dictionary) + np.arange(len(others))
        return lists, place


@lru_cache(maxsize=1)
def stretch_encoder(tokenizer_json: str) -> StretchEncoder:
    """The encoder that all tasks of a worker share."""
    return StretchEncoder(tokenizer_json)


def encode_texts(texts: pa.StringArray, encoder: StretchEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, each text's followed by ``end_id``, and where each text's begin.

    The latter has one more entry, the number of all ids. Each different stretch of the texts is encoded
    once. A null text counts as empty.
    """
    stretches = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    first = stretches.offsets.to_numpy()
    # Text without any white space around it gives empty stretches, which have no ids.
    coded = stretches.flatten().dictionary_encode()
    lists, place = encoder.encode(coded.dictionary)
    found = lists.take(pa.array(place[coded.indices.to_numpy()]))
    starts = found.offsets.to_numpy()[first - first[0]] + np.arange(len(first))
    out = np.full(starts[-1], end_id, "<u4")
    inside = np.ones(len(out), bool)
    inside[starts[1:] - 1] = False
    out[inside] = found.flatten().to_numpy()
    return out, starts


def token_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Tokenises every text, adds ``end_id``, and cuts what is longer than ``capacity``.

    Returns the id, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (binary, little-endian unsigned 32-bit). A null or empty text gives one piece that
    holds ``end_id`` alone. Ids may be null or repeat; other columns are ignored.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = plain.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = stretch_encoder(tokenizer_json)
        for batch in gathered(batches, "text", TEXT_BYTES):
            rows, piece, ids = [], [], []
            numbers, starts = encode_texts(batch.column("text"), encoder, end_id)
            for row, (first, last) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                for k, start in enumerate(range(first, last, capacity)):
                    rows.append(row)
                    piece.append(k)
                    ids.append(numbers[start:min(last, start + capacity)].tobytes())
            piece = np.array(piece, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(piece.astype(np.int32)),
                 pa.array(piece * capacity), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"])

    return (plain.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_col))


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """Lengths whose sum comes closest to ``room`` without exceeding it.

    ``counts`` holds how many pieces there are of each length. Bit ``n`` of ``sums`` is set
    once some combination has ``n`` tokens; longer pieces are tried first.
    """
    sums, steps, goal = 1, [], 1 << room
    mask = (goal << 1) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        for _ in range(min(int(counts[length]), room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums & goal:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    order = np.argsort(lengths, kind="stable")
    next_of = np.cumsum(counts) - counts  # next unused place in ``order``, by length
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, longest = 0, capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return sequence, offset
        counts[longest] -= 1
        chosen = [longest, *fullest(counts, capacity - longest)]
        counts[longest] += 1
        used, needs = np.unique(chosen, return_counts=True)
        # A full sequence cannot be bettered, so it is repeated while its pieces last.
        times = int((counts[used] // needs).min()) if sum(chosen) == capacity else 1
        at = 0
        for length in chosen:
            taken = order[next_of[length]:next_of[length] + times]
            sequence[taken] = made + np.arange(times)
            offset[taken] = at
            next_of[length] += times
            counts[length] -= times
            at += length
        made += times


def pack_pieces(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows whose lengths are 1 to ``capacity``.

    Sequences are filled from 0 without gaps. Rows are dealt out evenly, whatever they hold,
    into groups of about ``group_pieces``; an empty table gives an empty result.
    """
    stored = Workspace(pieces.sparkSession, "packing").store(pieces)
    groups = max(1, -(-stored.count() // group_pieces))
    names = [c for c in stored.columns if c not in ("sequence_id", "offset")]
    dealt = stored.select(*names, F.pmod(F.xxhash64(F.monotonically_increasing_id()),
                                         F.lit(groups)).alias("__group"))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table.column(length_col).to_numpy(), capacity)
        group = table.column("__group")[0].as_py()
        return (table.drop_columns("__group")
                .append_column("sequence_id", pa.array((group << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join([*(f"`{c}` {stored.schema[c].dataType.simpleString()}" for c in names),
                        "sequence_id long, offset long"])
    return dealt.groupBy("__group").applyInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    checksum: Column = F.crc32("ids").alias("ids_crc32")
    pieces = token_pieces(docs, tokenizer_json)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", checksum))


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's text; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all ``documents`` into sequences of at most 4096 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())

"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The merges run over a *pair occurrence index*: the distinct words a task has
not met yet are laid out as one row of symbols, every mergeable pair of
neighbours is mapped to all its positions, and the ranks in use are applied in
ascending order.  A merge changes only the lists of the pairs beside it.

Words are encoded once and kept in a bounded table.  For texts of common
characters the normalisation and word rules of lower-casing vocabularies are
applied by one pattern; any other text is split at white space, which neither
rule looks past, and its pieces go through the tokenizer file's own rules.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from conflux.llm.texts import map_texts, read_table

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: White space as Unicode defines it.  ``str.split`` also splits at the four separators U+001C to U+001F.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Characters outside Latin text and its punctuation: case, composition or class may depend on more than the character.
UNCOMMON = re.compile(r"[^\t-\r -\u0233\u2010-\u2027\u20ac]")
#: The rules that ``COMMON_WORD`` and lower-casing stand for, as tokenizer files write them.
COMMON_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"},
]
COMMON_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTER, NUMBER = r"[^\W\d_\xb2\xb3\xb9\xbc-\xbe]", r"[\d\xb2\xb3\xb9\xbc-\xbe]"
COMMON_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|{LETTER}+|{NUMBER}|(?:(?!{LETTER}|{NUMBER})\S)+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others in turn for the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


class PairEncoder:
    """Encodes and decodes texts with the tokenizer definition ``source`` (JSON text)."""

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        library, spec = Tokenizer.from_str(source), json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("the file does not define a plain byte-pair vocabulary")
        special = spec["added_tokens"]
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError("special tokens that match normalised text or take white space are not supported")
        self.normalizer, self.pre_tokenizer, self.decoder = library.normalizer, library.pre_tokenizer, library.decoder
        self.vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in special}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(names) + ")") if names else None
        self.tokens = {i: t for t, i in self.vocabulary.items()} | {t["id"]: t["content"] for t in special}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = [(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in pairs]
        self.rank = {a << 32 | b: r for r, (a, b, _) in enumerate(self.merges)}
        self.pair_keys = np.array(sorted(self.rank), dtype=np.int64)
        self.pair_ranks = np.array([self.rank[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        rules = (spec.get("normalizer") or {}).get("normalizers"), (spec.get("pre_tokenizer") or {}).get("pretokenizers")
        self.common = rules[0] == COMMON_NORMALIZER and (
            [(p["type"], p.get("pattern")) for p in rules[1] or []]
            == [("Split", {"Regex": COMMON_PATTERN}), ("ByteLevel", None)]
        )
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        row: list[int] = []
        lengths = []
        for word in words:
            symbols = [*word[:-1], word[-1] + self.suffix]
            ids = [self.vocabulary[s] for s in symbols if s in self.vocabulary]
            row += ids
            lengths.append(len(ids))
        if not row:
            return [b""] * len(words)
        ends = np.cumsum(lengths)
        symbols = np.array(row, dtype=np.int64)
        last = np.zeros(len(row), dtype=bool)
        last[ends[ends > 0] - 1] = True
        following = np.where(last, -1, np.arange(1, len(row) + 1))
        before = np.concatenate(([-1], np.where(last[:-1], -1, np.arange(len(row) - 1))))

        keys = symbols[:-1] << 32 | symbols[1:]
        found = np.minimum(np.searchsorted(self.pair_keys, keys), max(len(self.pair_keys) - 1, 0))
        at = np.flatnonzero((self.pair_keys[found] == keys) & ~last[:-1]) if len(self.pair_keys) else np.array([], int)
        ranks = self.pair_ranks[found[at]] if len(at) else at
        order = np.argsort(ranks, kind="stable")
        active, starts = np.unique(ranks[order], return_index=True)
        where = dict(zip(active.tolist(), (x.tolist() for x in np.split(at[order], starts[1:])), strict=False))

        row = self._apply(symbols.tolist(), following.tolist(), before.tolist(), where)
        merged = np.array(row, dtype=np.int64)
        alive = merged >= 0
        data = merged[alive].astype("<u4").tobytes()
        stops = np.concatenate(([0], np.cumsum(alive)))[ends] * 4
        return [data[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]

    def _apply(self, row: list[int], following: list[int], before: list[int], where: dict[int, list[int]]) -> list[int]:
        """Applies the ranks in ``where`` (rank to positions) in ascending order; merged-away symbols become -1."""
        ranks, merges = self.rank, self.merges
        heap = list(where)
        heapq.heapify(heap)
        while heap:
            rank = heapq.heappop(heap)
            left, right, new = merges[rank]
            for i in sorted(where.pop(rank)):
                j = following[i]
                if j < 0 or row[i] != left or row[j] != right:
                    continue  # an earlier merge took one of the two
                row[i], row[j] = new, -1
                k = following[i] = following[j]
                if k >= 0:
                    before[k] = i
                    r = ranks.get(new << 32 | row[k])
                    if r is not None:
                        if r in where:
                            where[r].append(i)
                        else:
                            where[r] = [i]
                            heapq.heappush(heap, r)
                h = before[i]
                if h >= 0:
                    r = ranks.get(row[h] << 32 | new)
                    if r is not None:
                        if r in where:
                            where[r].append(h)
                        else:
                            where[r] = [h]
                            heapq.heappush(heap, r)
        return row

    def _split(self, span: str) -> list[str]:
        """Keys of ``known`` for a text without special tokens: common words, or pieces that begin with a space."""
        if self.common and not UNCOMMON.search(span):
            return COMMON_WORD.findall(span.lower())
        return [" " + piece for piece in WHITE_SPACE.split(span) if piece]

    def _learn(self, keys: list[str]) -> None:
        """Encodes words and pieces not met before and remembers their ids."""
        words: dict[str, int] = {}
        parts = []
        for key in keys:
            if key[0] != " ":
                own = [key.encode().decode("latin-1").translate(self.letters)]
            else:
                text = self.normalizer.normalize_str(key[1:]) if self.normalizer else key[1:]
                own = [w for w, _ in self.pre_tokenizer.pre_tokenize_str(text)] if self.pre_tokenizer else [text]
            parts.append([words.setdefault(w, len(words)) for w in own if w])
        ids = self.merge_words(list(words))
        for key, own in zip(keys, parts, strict=True):
            self.known[key] = ids[own[0]] if len(own) == 1 else b"".join([ids[k] for k in own])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        rows, new = [], set()
        for text in texts:
            marked = self.special_pattern and any(s in text for s in self.special)
            row = []
            for span in self.special_pattern.split(text) if marked else [text]:
                if span in self.special:
                    row.append(" " + span)
                    self.known[" " + span] = self.special[span]
                else:
                    row += self._split(span)
            rows.append(row)
            new.update(row)
        known = self.known
        self._learn([key for key in new if key not in known])
        return [b"".join([known[key] for key in row]) for row in rows]

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian 32-bit integers; special tokens are kept."""
        name = self.tokens
        tokens = [name[i] for i in np.frombuffer(ids, "<u4").tolist()]
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)


def encoder(spark: SparkSession, path: str):
    """A factory of :class:`PairEncoder` for tasks; the file is read on the driver and broadcast."""
    with open(path, encoding="utf-8") as f:
        source = spark.sparkContext.broadcast(f.read())
    return lambda: PairEncoder(source.value)


def encode(df: DataFrame, path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``ids`` (array of the token ids of the whole text; empty for a null or empty text)."""
    build = encoder(df.sparkSession, path)

    def make():
        model = build()
        return lambda texts: [[np.frombuffer(x, "<u4").astype("i4") for x in model.encode(texts)]]

    return map_texts(df, text_col, make, T.StructType().add("ids", T.ArrayType(T.IntegerType())), keep)


def round_trip(df: DataFrame, path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``n_tokens`` and SHA-256 digests of the ids and of the text decoded from them.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.  A null or empty text has no
    tokens and decodes to the empty text.
    """
    build = encoder(df.sparkSession, path)

    def make():
        model = build()

        def run(texts: list[str]) -> list[list]:
            ids = model.encode(texts)
            return [
                [len(x) // 4 for x in ids],
                [hashlib.sha256(x).hexdigest() for x in ids],
                [hashlib.sha256(model.decode(x).encode("utf-8", "replace")).hexdigest() for x in ids],
            ]

        return run

    schema = T.StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return map_texts(df, text_col, make, schema, keep)


def encode_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document; ``tokenizer`` defaults to the word-ending vocabulary."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(read_table(spark, root, "documents"), path)

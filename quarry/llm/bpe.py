"""BPE encoding and decoding of whole texts by walking the trie of their distinct words.

The BPE encoding of a word's prefix is settled by its last token alone: it is the one token that ends
there and that merging leaves next to the last token before it. Visiting the distinct words in sorted
order is a depth-first walk of their trie, so states of a shared prefix are computed once and kept on a
stack while any word below it is encoded. Texts are then looked up piece by piece; nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from quarry.llm.batches import read_documents, slices

WORD_END = "</w>"
# Encoded pieces, and words within them, that a worker remembers (about 250 MB in all); beyond it each memory starts afresh.
REMEMBERED_PIECES, REMEMBERED_WORDS = 300_000, 400_000

_WHITE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                         0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))  # Unicode's white space
_PIECES = regex.compile(rf"[^{_WHITE}]+")
_CONTROL_SPACE = regex.compile(r"[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself where visible, else the next from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)}


class TrieEncoder:
    """Encodes pieces of text (runs without white space) with a word-end BPE vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.ids = spec["model"]["vocab"]
        self.codes = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        # Letters in the longest token that ends in the given one or two letters.
        self.reach: dict[str, int] = {}
        for token in self.ids:
            letters = token.removesuffix(WORD_END)
            for end in {letters[-1:], letters[-2:]}:
                key = end + token[len(letters):]
                self.reach[key] = max(self.reach.get(key, 1), len(letters))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.ascii_words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # Case, composed letters and classes of other text follow the library's version of Unicode.
        library = Tokenizer.from_str(definition)
        self.letters = _byte_letters()
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, tuple[bytes, str]] = {"": (b"", "")}
        self.words: dict[str, tuple[bytes, str]] = {}
        self.forget()

    def forget(self, pieces: int = 0, words: int = 0) -> None:
        """Drop the encodings of pieces and words where there are more than stated; those of special tokens stay."""
        if len(self.pieces) > pieces:
            self.pieces = {t: (i.to_bytes(4, "little"), t) for t, i in self.special.items()}
        if len(self.words) > words:
            self.words = {}

    def _merged(self, symbols: list[str]) -> list[str]:
        """Plain BPE: join the pair of lowest rank, leftmost first, until none is left."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _stay_apart(self, left: str, right: str) -> bool:
        """True if BPE encodes the letters of the two tokens as just these two; ``left`` is empty at a word's start."""
        known = self.neighbours.get((left, right))
        if known is None:
            letters = list(left + right.removesuffix(WORD_END))
            if right.endswith(WORD_END):
                letters[-1] += WORD_END
            known = self.neighbours[left, right] = self._merged(letters) == ([left, right] if left else [right])
        return known

    def _last_token(self, word: str, end: int, closing: str, before: list[str]) -> str:
        """Last token of the encoding of ``word[:end]``; ``before`` holds those of the shorter prefixes."""
        ids, apart = self.ids, self.neighbours
        reach = self.reach.get(word[max(0, end - 2):end] + closing, 1)
        for start in range(max(0, end - reach), end):
            token = word[start:end] + closing
            if token in ids:
                known = apart.get((before[start], token))
                if known or known is None and self._stay_apart(before[start], token):
                    return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def encode_words(self, words: set[str]) -> dict[str, list[str]]:
        """Tokens of each word (in byte letters), by one depth-first walk of the words' trie."""
        found, previous = {}, ""
        states = [""]  # by depth: last token of the prefix that leads there
        for word in sorted(words):
            shared, size = 0, len(word)
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del states[min(shared, size - 1) + 1:]
            for end in range(len(states), size):
                states.append(self._last_token(word, end, "", states))
            token = self._last_token(word, size, WORD_END, states)
            tokens, end = [token], size - len(token) + len(WORD_END)
            while end:
                tokens.append(token := states[end])
                end -= len(token)
            tokens.reverse()
            found[word] = tokens
            previous = word
        return found

    def _words(self, pieces: set[str]) -> dict[str, list[str]]:
        """Words of each piece, every byte as one printable letter (visible ASCII stands for itself)."""
        plain = [p for p in pieces if p.isascii() and p.isprintable()]
        found = {p: [p.lower()] if p.isalpha() else self.ascii_words.findall(p.lower()) for p in plain}
        other = list(pieces.difference(found))
        # No piece holds white space, so all can be normalised in one go.
        for piece, text in zip(other, self.normalizer.normalize_str(" ".join(other)).split(" ")):
            if text.isalpha():
                found[piece] = [text.encode().decode("latin-1").translate(self.letters)]
            else:
                found[piece] = [w for w, _ in self.pre_tokenizer.pre_tokenize_str(text)]
        return found

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not yet known and remember them."""
        parts = self._words(pieces)
        known, codes = self.words, self.codes
        for word, tokens in self.encode_words({w for words in parts.values() for w in words if w not in known}).items():
            known[word] = b"".join([codes[t] for t in tokens]), " ".join(tokens)
        for piece, words in parts.items():
            if len(words) == 1:
                self.pieces[piece] = known[words[0]]
            else:
                found = [known[w] for w in words]
                self.pieces[piece] = b"".join([f[0] for f in found]), " ".join([f[1] for f in found])

    def split(self, text: str) -> list[str]:
        """Pieces of ``text`` that are encoded independently of each other."""
        if self.split_special and "<|" in text:
            parts = self.split_special.split(text)
            return [p for part in parts for p in ([part] if part in self.special else _PIECES.findall(part))]
        return _PIECES.findall(text) if _CONTROL_SPACE.search(text) else text.split()

    def encode(self, texts: list[str], remembered: tuple[int, int] = (REMEMBERED_PIECES, REMEMBERED_WORDS)) -> list[tuple[bytes, str]]:
        """Per text: its token ids as little-endian 32-bit integers, and the decoded text."""
        split = [self.split(t) for t in texts]
        self.forget(*remembered)
        self.learn({p for pieces in split for p in pieces}.difference(self.pieces))
        rows = []
        for pieces in split:
            codes, decoded = zip(*map(self.pieces.__getitem__, pieces)) if pieces else ((), ())
            rows.append((b"".join(codes), " ".join(decoded)))
        return rows


def definition_at(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _encoder(shared, known: dict = {}) -> TrieEncoder:
    """One encoder per Python worker, kept between tasks."""
    if shared.id not in known:
        known.clear()
        known[shared.id] = TrieEncoder(shared.value)
    return known[shared.id]


class _Shared:
    """The tokenizer file as a broadcast of fixed size, with a name that workers can remember it by."""

    def __init__(self, spark: SparkSession, definition: str):
        self.sent = spark.sparkContext.broadcast(definition)
        self.id = hashlib.sha256(definition.encode()).hexdigest()

    @property
    def value(self) -> str:
        return self.sent.value


def encode_documents(docs: DataFrame, definition: str, ids: bool = False, at_once: int = 4_000_000,
                     remembered: tuple[int, int] = (REMEMBERED_PIECES, REMEMBERED_WORDS)) -> DataFrame:
    """``docs`` without its text, with the encoding of every whole text.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8); with ``ids`` also ``token_ids`` and ``decoded``.
    A NULL text counts as empty and has no token. Rows are never merged or dropped.

    Where memory is short, let workers encode fewer bytes of text ``at_once`` and keep fewer ``remembered`` pieces
    and words; this takes longer and gives the same result.
    """
    shared = _Shared(docs.sparkSession, definition)
    new = StructType.fromDDL("n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>, decoded string" * ids)
    taken = {f.name.lower() for f in new} | {"text"}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    schema = StructType([*kept, *new])

    def run(batches):
        encoder, types = _encoder(shared), to_arrow_schema(new).types
        for batch in batches:
            for some in slices(batch, size=at_once):
                encoded = encoder.encode([t or "" for t in some.column("text").to_pylist()], remembered)
                counts = np.array([len(raw) // 4 for raw, _ in encoded])
                made = [counts, [hashlib.sha256(raw).hexdigest() for raw, _ in encoded], [hashlib.sha256(text.encode()).hexdigest() for _, text in encoded]]
                if ids:
                    every = np.frombuffer(b"".join([raw for raw, _ in encoded]), "<i4")
                    made += [pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), every), [text for _, text in encoded]]
                columns = [some.column(f.name) for f in kept] + [c.cast(t) if isinstance(c, pa.Array) else pa.array(c, type=t) for c, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*[f"`{f.name}`" for f in kept], "text").mapInArrow(run, schema)


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    return encode_documents(read_documents(spark, folder).select("doc_id", "text"), definition_at())

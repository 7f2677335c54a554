"""BPE encoding and decoding of whole texts, cut at forced boundaries.

A byte pair that occurs inside no token of a vocabulary can never be merged, so
a text may be cut between the two bytes and its fragments encoded on their own:
the concatenated ids are those of the whole text. Only pairs whose second byte
is a blank, line break, comma or full stop are used, and only where the
pre-tokenizer breaks as well: elsewhere, as in ``},``, a cut would move the
end-of-word mark that some vocabularies put on a word's last piece.

Fragments repeat a lot (most are words), so each Python worker remembers the
ids of those it met lately, and the tokenizer only sees new ones. Memory stays
in proportion to one slice of texts, whatever the size of the table.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

# Fragments, and their characters, in each of the two generations that a Python worker remembers.
FRAGMENTS_KEPT, CHARACTERS_KEPT = 150_000, 5_000_000
# Texts encoded at a time within an Arrow batch.
TEXTS_AT_A_TIME = 500
# Words whose letters no normaliser changes but for case.
PLAIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte value.

    Printable Latin-1 bytes stand for themselves; the others take the characters
    from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def joined_pairs(tokenizer_json: str) -> set[tuple[int, int]]:
    """Byte pairs that stand side by side inside some token of the vocabulary."""
    model = json.loads(tokenizer_json)["model"]
    suffix, alphabet = model.get("end_of_word_suffix") or "", byte_alphabet()
    pairs: set[tuple[int, int]] = set()
    for token in model["vocab"]:
        token = token.removesuffix(suffix) if suffix else token
        codes = [alphabet[c] for c in token if c in alphabet]
        pairs.update(zip(codes, codes[1:]))
    return pairs


def forced_cuts(tokenizer_json: str) -> re.Pattern:
    """Matches the empty string wherever a text is certain to be cut.

    That is between a visible ASCII character and a blank, line break, comma or
    full stop, if the pre-tokenizer parts the two and no token holds them side by
    side.
    """
    pairs, pre_tokenizer = joined_pairs(tokenizer_json), Tokenizer.from_str(tokenizer_json).pre_tokenizer

    def parted(two: str) -> bool:
        return not any(start < 1 < end for _, (start, end) in pre_tokenizer.pre_tokenize_str(two))

    cuts = []
    for after in " \n,.":
        before = "".join(re.escape(chr(b)) for b in range(33, 127)
                         if (b, ord(after)) not in pairs and parted(chr(b) + after))
        if before:
            cuts.append(f"(?={re.escape(after)})(?<=[{before}])")
    return re.compile("|".join(cuts) or r"(?!)")


class FragmentEncoder:
    """Encodes texts fragment by fragment and remembers the fragments' ids.

    Special tokens written out in a text hold no forced cut, so they are found
    within their fragment as they would be in the whole text.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = forced_cuts(tokenizer_json)
        self.written = {byte: char for char, byte in byte_alphabet().items()}
        self.marks = self.word_marks()
        self.lowers = self.normalized("Ab") == "ab"
        self.characters = 0  # of the fragments in the young generation
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def normalized(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def word_marks(self) -> dict[str, str]:
        """What the tokenizer writes before a word for the blank it follows, by that blank.

        A blank is absent where it stays a piece of its own.
        """
        marks = {}
        for blank in ("", " ", "\n"):
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normalized(f"{blank}\u00e9"))
            written = "\u00e9".encode().decode("latin-1").translate(self.written)
            if len(pieces) == 1 and pieces[0][0].endswith(written):
                marks[blank] = pieces[0][0].removesuffix(written)
        return marks

    def encode_new(self, fragments: list[str]) -> None:
        """Remember the ids of fragments not met lately.

        A word of Latin-1 letters is one piece for the merges, whatever the
        tokenizer does to other text, so it goes to them directly.
        """
        others, merge = [], self.tokenizer.model.tokenize
        for fragment in fragments:
            word = fragment.lstrip(" \n")
            mark = self.marks.get(fragment[:len(fragment) - len(word)])
            if mark is not None and PLAIN_WORD.fullmatch(word):
                if self.lowers:
                    word = word.lower()
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.written)
                ids = [piece.id for piece in merge(mark + word)]
                self.young[fragment] = pack(f"<{len(ids)}i", *ids)
            else:
                others.append(fragment)
        for fragment, got in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.young[fragment] = pack(f"<{len(got)}i", *got.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers."""
        split = [self.cuts.split(t) for t in texts]
        met = set().union(*split)
        if len(self.young) + len(met) > FRAGMENTS_KEPT or self.characters > CHARACTERS_KEPT:
            self.young, self.old, self.characters = {}, self.young, 0
        new, unseen = [], met.difference(self.young)
        self.characters += sum(map(len, unseen))
        for fragment in unseen:
            ids = self.old.get(fragment)
            if ids is None:
                new.append(fragment)
            else:
                self.young[fragment] = ids
        self.encode_new(new)
        return [b"".join(map(self.young.__getitem__, fragments)) for fragments in split]


class TokenDecoder:
    """Decodes token ids exactly as the tokenizer does, special tokens included."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.plain = self.tokenizer.decoder is None
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)] if self.plain else []

    def decode(self, ids: list[list[int]]) -> list[str]:
        if self.plain:  # without a decoder the tokens are joined by blanks
            return [" ".join(map(self.tokens.__getitem__, x)) for x in ids]
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> FragmentEncoder:
    return FragmentEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def _decoder(tokenizer_json: str) -> TokenDecoder:
    return TokenDecoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, read once where the job is started."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of the whole text.

    With ``decoded``, a column of that name holds the text decoded back from the
    ids, special tokens included. A null text counts as empty and has no ids.
    All rows stay, in whatever number they repeat, and so do the other columns;
    columns that already bear one of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    added = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    added += [T.StructField(decoded, T.StringType())] if decoded else []
    kept = [c for c in docs.columns if c.lower() not in {f.name.lower() for f in added}]
    schema = T.StructType([*docs.select(*kept).schema.fields, *added])

    def run(batches):
        encoder, decoder = _encoder(shared.value), _decoder(shared.value) if decoded else None
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_A_TIME):
                batch = whole.slice(at, TEXTS_AT_A_TIME)
                found = encoder.encode([t or "" for t in batch.column(text).to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
                columns = [batch.column(c) for c in kept]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), values))
                if decoder:
                    texts = decoder.decode([np.frombuffer(x, dtype="<i4").tolist() for x in found])
                    columns.append(pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer_json: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``tokens`` with the column ``decoded``: the text that the token ids stand for.

    Null ids give an empty text. A column that already bears the name is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept = [c for c in tokens.columns if c.lower() != decoded.lower()]
    schema = T.StructType([*tokens.select(*kept).schema.fields, T.StructField(decoded, T.StringType())])

    def run(batches):
        decoder = _decoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_A_TIME):
                batch = whole.slice(at, TEXTS_AT_A_TIME)
                texts = decoder.decode([x or [] for x in batch.column(ids).to_pylist()])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                                 names=schema.names)

    return tokens.select(*dict.fromkeys([*kept, ids])).mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and decoded text.

    Two runs, or two versions of a tokenizer, can be compared by these columns
    without moving the texts. ``ids_sha256`` covers the decimal ids joined by one
    blank.
    """
    tokens = encode(docs.select("doc_id", "text"), tokenizer_json, decoded="decoded")
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

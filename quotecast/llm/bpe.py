"""Byte-level BPE: texts to token ids with their offsets, and back.

Texts are split before merging as by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?others| spaces not before a word | spaces

but without a regular expression.  A character's class, and what follows it where
that matters, is a symbol; reading a symbol moves a small automaton from one open
piece to the next.  Such moves compose, and composition is associative, so a scan
over whole arrays of characters finds the state before each of them, and with
it where pieces begin.  Each distinct piece is merged once and then remembered.

A null text encodes as an empty one, to no tokens.  Text that spells a special
token is ordinary text.  Texts are encoded whole: a task needs about 60 bytes of memory for each
byte of its longest text, and a single word of megabytes, which is one piece, about 200.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import add_columns, lists, utf8
from quotecast.llm.tables import documents

RANKS = "byte_bpe_50k.tiktoken"
#: Pieces that a task remembers, about 20 MB; it starts afresh beyond that.
CACHE = 100_000
#: Text encoded, or tokens decoded, at a time.
SLICE = 1 << 18
#: Bytes of a piece from which it is merged on its own, and not remembered.
LONG = 64
#: What the pattern takes as white space.
SPACE_POINTS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbols: a letter, a digit, any other sign; an apostrophe before one or two letters
# that it takes with it; a blank or another space right before a word; other spaces;
# the end of a text.
LETTER, DIGIT, OTHER, TAKES_1, TAKES_2, BLANK_BEFORE, SPACE_BEFORE, SPACE, END = range(9)
# States, by what is open: nothing, letters, digits, others, a blank that joins the
# next piece, spaces, and an apostrophe that takes one or two more letters.
NONE, LETTERS, DIGITS, OTHERS, BLANK, SPACES, TAKE_1, TAKE_2 = range(8)


def _move(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this symbol."""
    if state in (TAKE_1, TAKE_2) and symbol == LETTER:
        return (NONE if state == TAKE_1 else TAKE_1), False
    if symbol in (LETTER, DIGIT):
        own = LETTERS if symbol == LETTER else DIGITS
        return own, state not in (own, BLANK)
    if symbol in (OTHER, TAKES_1, TAKES_2):
        if symbol == OTHER or state in (OTHERS, BLANK):
            return OTHERS, state not in (OTHERS, BLANK)
        return (TAKE_1 if symbol == TAKES_1 else TAKE_2), True
    if symbol == SPACE:
        return SPACES, state != SPACES
    return (BLANK if symbol == BLANK_BEFORE else NONE), True


@functools.lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each symbol's move; the table that composes two moves; the end state of each move from each state; where pieces begin."""
    moves = [tuple(_move(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    known = list(dict.fromkeys(moves))
    for move in known:
        for then in moves:
            if (both := tuple(then[state] for state in move)) not in known:
                known.append(both)
    place = {move: i for i, move in enumerate(known)}
    table = np.array([[place[tuple(b[state] for state in a)] for b in known] for a in known], np.uint8)
    begins = np.array([[_move(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return np.array([place[m] for m in moves], np.uint8), table, np.array(known, np.uint8), begins


@functools.lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of each code point; one past the last stands for the end of a text."""
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    classes = np.full(0x110001, OTHER, np.uint8)
    classes[:-1][kinds == "L"] = LETTER
    classes[:-1][kinds == "N"] = DIGIT
    classes[SPACE_POINTS] = SPACE
    classes[-1] = END
    return classes


def _symbols(points: np.ndarray) -> np.ndarray:
    symbols = _classes()[points]
    nexts = np.append(symbols[1:], END)
    last = (symbols == SPACE) & (nexts != SPACE) & (nexts != END)
    symbols[last] = np.where(points[last] == ord(" "), BLANK_BEFORE, SPACE_BEFORE)
    quotes = np.flatnonzero(points[:-2] == ord("'"))  # the last point ends a text
    one, two = points[quotes + 1], points[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = TAKES_1
    for a, b in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = TAKES_2
    if len(points) > 2 and points[-3:-1].tolist() in [[ord("'"), ord(c)] for c in "stmd"]:
        symbols[-3] = TAKES_1
    return symbols


def piece_starts(points: np.ndarray, width: int = 128) -> np.ndarray:
    """Where pieces begin in an array of code points, in which 0x110000 ends each text."""
    moves, table, ends, begins = _automaton()
    symbols = _symbols(points)
    height = -(-len(points) // width)
    padded = np.full(height * width, moves[END], np.uint8)
    padded[: len(points)] = moves[symbols]
    # the text as rows of `width` characters: first the moves composed along each row,
    # then those of whole rows, doubling the distance
    along = np.ascontiguousarray(padded.reshape(height, width).T)
    for i in range(1, width):
        along[i] = table[along[i - 1], along[i]]
    rows, step = along[-1].copy(), 1
    while step < height:
        rows[step:] = table[rows[:-step], rows[step:]]
        step *= 2
    entered = np.append(np.uint8(NONE), ends[rows[:-1], NONE])
    after = ends[along, entered].T.reshape(-1)[: len(points)]
    before = np.append(np.uint8(NONE), after[:-1])
    return np.flatnonzero(begins[before, symbols])


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and the byte at which each begins."""
    begin = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[begin].astype(np.uint32)
    points = lead.copy()
    more = np.append(data, np.zeros(3, np.uint8)) & 0x3F
    for low, high, bits, n in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0xF8, 0x07, 3)):
        at = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[at] & bits
        for i in range(1, n + 1):
            value = (value << 6) | more[begin[at] + i]
        points[at] = value
    return points, begin


class Vocabulary:
    """Ranks of tokens, which are their ids, and the pieces that a task has merged lately."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.pieces = ranks, {}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens])
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}  # two tokens as one number, with the rank of what they make
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None:
                    pairs[a * len(self.tokens) + b] = rank
        self.pairs = np.array(sorted(pairs) or [-1])
        self.made = np.array([pairs.get(p, 0) for p in self.pairs.tolist()])

    def encode(self, pieces: list[bytes]) -> np.ndarray:
        """The token ids of some pieces, one after another.  Each distinct piece is merged once."""
        new = {p for p in pieces if p not in self.pieces}
        if len(self.pieces) + len(new) > CACHE:
            self.pieces.clear()
            new = set(pieces)
        long = [p for p in new if len(p) >= LONG]
        short = list(new.difference(long))
        self.pieces.update(zip(short, self._merge(short), strict=True))
        self.pieces.update((p, np.array(self._merge_long(p), np.int32).tobytes()) for p in long)
        ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)
        for piece in long:
            del self.pieces[piece]
        return ids

    def _ranks(self, tokens: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the token at each place joined with the next one, or the number of tokens if they do not join."""
        after = np.minimum(at + 1, len(tokens) - 1)
        pair = tokens[at] * len(self.tokens) + tokens[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (owner[at] == owner[after]) & (after > at), self.made[found], len(self.tokens))

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as bytes of 32-bit numbers.

        As long as any pair of a piece has a rank, the pair of lowest rank is joined, the first
        of equals; each step does so in all pieces side by side.
        """
        tokens = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), np.array([len(p) for p in pieces], np.int64))
        ranks, merged = self._ranks(tokens, owner, np.arange(len(tokens))), []
        while len(tokens):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(tokens))))
            going = lowest < len(self.tokens)
            merged.append((owner[~going], tokens[~going]))
            owner, tokens, ranks = owner[going], tokens[going], ranks[going]
            at = np.flatnonzero(ranks == lowest[going])
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])[: len(at)]]
            tokens[at] = ranks[at]
            stays = np.ones(len(tokens), bool)
            stays[at + 1] = False
            owner, tokens, ranks = owner[stays], tokens[stays], ranks[stays]
            at -= np.arange(len(at))  # each place moves up by the tokens removed before it
            for changed in (at, at[at > 0] - 1):
                ranks[changed] = self._ranks(tokens, owner, changed)
        if not merged:
            return []
        owner, tokens = (np.concatenate(column) for column in zip(*merged, strict=True))
        data = tokens[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))
        return [data[a:b] for a, b in itertools.pairwise([0, *ends.tolist()])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same for one piece, in a time that hardly grows faster than its length."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that begins at each byte
        waiting = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, middle, last = heapq.heappop(waiting)
            if end[i] != middle or end[middle] != last:
                continue  # one of the two has been merged since
            end[i], end[middle] = last, 0
            if last < n:
                before[last] = i
                if (rank := ranks.get(piece[i : end[last]])) is not None:
                    heapq.heappush(waiting, (rank, i, last, end[last]))
            if (j := before[i]) >= 0 and (rank := ranks.get(piece[j:last])) is not None:
                heapq.heappush(waiting, (rank, j, i, last))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids


@functools.lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    """The vocabulary in the content of a rank file."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())})


def forget(ranks_file: bytes) -> None:
    """Frees what a task remembers, as its process may go on to other work."""
    vocabulary(ranks_file).pieces.clear()


def tokenise(texts: pa.Array, ranks_file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of some texts, the byte of its text at which each begins, and the number in each text."""
    known = vocabulary(ranks_file)
    data, rows = utf8(texts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    points, begin = code_points(data)
    ends = np.searchsorted(begin, rows[1:])
    starts = piece_starts(np.insert(points, ends, 0x110000))
    cuts, whole = [*np.insert(begin, ends, rows[1:])[starts].tolist(), len(data)], data.tobytes()
    ids = known.encode([whole[a:b] for a, b in itertools.pairwise(cuts) if a < b])
    lengths = known.lengths[ids]
    first = np.cumsum(lengths) - lengths  # tokens cover the texts without a gap
    counts = np.diff(np.searchsorted(first, rows))
    return ids, first - np.repeat(rows[:-1], counts), counts


def read_ranks(folder: str | None = None) -> bytes:
    """The content of a rank file; the driver reads it and tasks get it with the operator."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_starts``, the byte of the text at which each token begins."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        ids, starts, counts = tokenise(part.column(part.schema.get_field_index("text")), ranks.value)
        return [lists(ids, counts, pa.int32()), lists(starts, counts, pa.int32())]

    return add_columns(docs, compute, "token_ids array<int>, token_starts array<int>", limit=SLICE, done=lambda: forget(ranks.value))


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        tokens = vocabulary(ranks.value).tokens
        rows = part.column(part.schema.get_field_index("token_ids")).to_pylist()
        return [pa.array([b"".join(map(tokens.__getitem__, ids or ())) for ids in rows], pa.binary())]

    return add_columns(encoded, compute, "decoded binary", text="token_ids", limit=SLICE)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its number of tokens and digests of their ids and of the text that they decode to."""
    encoded = encode(documents(spark, folder, "doc_id", "text"), tokenizer_dir).drop("text", "token_starts")
    return decode(encoded, tokenizer_dir).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Exact SentencePiece BPE encoding and decoding by backtracking.

A byte-pair encoding is the only way to cut a text into pieces such that every
pair of neighbours, merged again from single characters, comes apart at the
same place.  So the encoder walks the text with the longest piece that an
Aho-Corasick automaton finds at each position, checks it against the piece
before, tries shorter pieces when the two are not compatible, and steps back
when none fits.  A bitfield of positions known to fail keeps that linear.

Texts are cut where no piece of the vocabulary can cross, mostly between
words, and the ids of each such segment are remembered within a worker.

Null texts count as empty.  An empty text has no ids and decodes to an empty
string.  Rows are independent: repeated ids or texts give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from plumage.llm.batches import record_batch, text_slices

SPACE = "▁"
# Segments and pairs a worker remembers; both are emptied when full.
MAX_SEGMENTS = 300_000
MAX_PAIRS = 500_000


LETTER = r"[^\W\d_²³¹]"


def cut_pattern(pieces: Iterable[str]) -> str:
    """A pattern for the segments of a text that no piece reaches beyond.

    It cuts at line breaks, before white space and after letters, as far as
    none of the pieces holds such a place.
    """
    joined = "\n".join(pieces)
    if re.search(f"[^{SPACE}\n]{SPACE}", joined) or any("\n" in p for p in pieces):
        return ".+"
    if re.search(rf"{LETTER}(?!{LETTER}|\n|\Z)", joined):
        return f"\n+|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+"
    return rf"\n+|(?!\Z){SPACE}*(?:[^\w{SPACE}\n]|[\d_²³¹])*{LETTER}*"


class PieceCodec:
    """Encoder and decoder for one BPE model with byte fallback."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        if lib.normalize(" a  ééﬁ") != f"{SPACE * 2}a{SPACE * 2}ééﬁ":
            raise ValueError("only models that keep texts as they are can be used")
        count = lib.get_piece_size()
        self.byte_ids: dict[int, int] = {}
        self.ids: dict[str, int] = {}
        surface: list[bytes] = []
        for i in range(count):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                surface.append(bytes([value]))
            elif lib.is_control(i):
                surface.append(b"")
            elif lib.is_unknown(i):
                surface.append(" ⁇ ".encode())
            else:
                self.ids[piece] = i
                surface.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_ids) != 256:
            raise ValueError("only models with byte fallback can be used")
        self.score = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        # Each piece's text, then the same without the space that a text's first piece loses.
        self.count = count
        self.surface = pa.array(surface + [text.removeprefix(b" ") for text in surface], pa.binary())
        self.spaced = np.zeros(count, bool)
        self.spaced[[i for piece, i in self.ids.items() if piece[0] == SPACE]] = True
        self.silent = np.array([lib.is_control(i) for i in range(count)])
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # The next shorter piece (or lone character) that starts a piece.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), p[0]) for p in self.ids if len(p) > 1}
        self.segments = re.compile(cut_pattern(self.ids), re.DOTALL)
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge characters again and again by the best score, leftmost first."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best = max((score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == -np.inf:
                break
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces come out again when their characters are merged."""
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        fits = self.pairs[left, right] = self.merge(left + right) == [p for p in (left, right) if p]
        return fits

    def split(self, segment: str) -> list[str]:
        """The pieces of one segment; characters without a piece stand alone."""
        longest = list(segment)
        for end, piece in self.automaton.iter(segment):  # of one start, the longest comes last
            longest[end + 1 - len(piece)] = piece
        pairs, shorter, size = self.pairs, self.shorter, len(segment)
        failed = bytearray(size // 8 + 1)
        pieces: list[str] = []
        before, at, option = "", 0, longest[0]
        while True:
            while option is not None:
                end = at + len(option)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = pairs.get((before, option))
                    if fits is None:
                        fits = self.compatible(before, option)
                    if fits:
                        break
                option = shorter.get(option)
            if option is None:
                failed[at >> 3] |= 1 << (at & 7)
                option = shorter.get(pieces.pop())
                at -= len(before)
                before = pieces[-1] if pieces else ""
                continue
            pieces.append(option)
            if end == size:
                return pieces
            before, at, option = option, end, longest[end]

    def segment_ids(self, segment: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(segment):
            i = self.ids.get(piece)
            if i is None:
                ids.extend(self.byte_ids[b] for b in piece.encode())
            else:
                ids.append(i)
        return np.array(ids, np.int32).tobytes()

    def packed(self, text: str) -> bytes:
        """Ids of a text, which starts with its first ``SPACE``, as packed 32-bit integers."""
        known, out = self.known, []
        for segment in self.segments.findall(text):
            ids = known.get(segment)
            if ids is None:
                ids = self.segment_ids(segment)
                if len(segment) <= 32:
                    if len(known) >= MAX_SEGMENTS:
                        known.clear()
                    known[segment] = ids
            out.append(ids)
        return out[0] if len(out) == 1 else b"".join(out)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(SPACE + text.replace(" ", SPACE)) if text else b"", np.int32).tolist()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and the offset of each text's first.

        Texts whose words stand one space apart are encoded word by word, each
        distinct word once; in others, spaces can be part of longer pieces.
        """
        whole = pc.match_substring_regex(texts, f"^ |  |{SPACE}").to_numpy(zero_copy_only=False)
        plain = np.flatnonzero(~whole & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0))
        words = pc.split_pattern(texts.take(pa.array(plain)), " ")
        found = words.flatten().dictionary_encode()
        per_text = np.zeros(len(texts), np.int64)
        per_text[plain] = pc.list_value_length(words).to_numpy()
        ids = [self.packed(SPACE + word) for word in found.dictionary.to_pylist()]
        order = found.indices.to_numpy()
        rest = np.flatnonzero(whole)
        if len(rest):  # each counts as one more word, in its text's place
            ids += [self.packed(SPACE + texts[int(i)].as_py().replace(" ", SPACE)) for i in rest]
            places = (np.cumsum(per_text) - per_text)[rest]
            order = np.insert(order, places, len(found.dictionary) + np.arange(len(rest)))
            per_text[rest] = 1
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        return lists.take(pa.array(order)).flatten().to_numpy(), ends[np.concatenate([[0], np.cumsum(per_text)])]

    def decode_lists(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of many id lists laid end to end, cut at ``offsets``."""
        if not self.silent[ids].any():
            first = offsets[:-1][offsets[1:] > offsets[:-1]]
            ids = ids.copy()
            ids[first] += self.count * self.spaced[ids[first]]
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.surface.take(pa.array(ids))), b"")
            try:
                return joined.cast(pa.string())
            except pa.ArrowInvalid:  # bytes that make no characters
                return pa.array([self.text_of(raw) for raw in joined.to_pylist()], pa.string())
        return pa.array([self.decode_mixed(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())

    def decode_mixed(self, ids: np.ndarray) -> str:
        """Decode ids some of which are control ids: they add no text, but part the bytes around them."""
        runs = [run[self.silent[run[:1]].sum() :] for run in np.split(ids, np.flatnonzero(self.silent[ids]))]
        text = "".join(self.text_of(b"".join(self.surface.take(pa.array(run)).to_pylist())) for run in runs)
        heard = ids[~self.silent[ids]]
        return text[1:] if len(heard) and self.spaced[heard[0]] else text

    def text_of(self, raw: bytes) -> str:
        """Decode UTF-8; each byte that fits no character becomes one U+FFFD."""
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return raw.decode(errors="surrogateescape").translate({c: 0xFFFD for c in range(0xDC80, 0xDD00)})

    def decode(self, ids: list[int]) -> str:
        return self.decode_lists(np.array(ids, np.int32), np.array([0, len(ids)]))[0].as_py()


_codecs: dict[int, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """The worker's codec for a model, built once."""
    key = hash(model)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (array of piece ids) and ``decoded`` for every row of ``docs``.

    ``model`` is the content of a SentencePiece BPE model file; it is sent to
    the executors once, so they need no copy of the file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for part in text_slices(batches, max_bytes=6 << 20):
            ids, offsets = codec.encode_texts(pc.fill_null(part.column("text"), ""))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield record_batch("doc_id ids decoded", part.column("doc_id"), lists, codec.decode_lists(ids, offsets))

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, ids array<int>, decoded string")

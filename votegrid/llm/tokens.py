"""Token ids of texts by a public tokenizer file."""

from __future__ import annotations

import ctypes
import functools
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Latin letters. Byte-level tokenizers end a token between one of them and any ASCII character that is none.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LETTERS_ONLY = re.compile(f" ?[{LETTERS}]+")
# Parts of a text that byte-level tokenizers never join. White space goes with what follows it.
PART = re.compile(rf" ?[{LETTERS}]++(?![^\x00-\x7f])|\n(?=[{LETTERS}])|\s*\S+|\s+")
# A blank that may share a token with white space around it.
LOOSE_BLANK = re.compile(r" (?!\S)")
# White space to Python, but not to the tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORDS_KEPT = 400_000
WORDS_AT_ONCE = 1 << 15
CHARS_AT_ONCE = 4_000_000


def release_memory() -> None:
    """Give freed memory back to the system.

    A Python worker lives on between tasks and stages, and its allocators would keep
    what it once needed from the executor's other work.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def byte_values() -> dict[str, int]:
    """The characters that stand for single bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class RecentWords:
    """What was learned of each word, forgotten when the word has long been out of use.

    Words live in two generations. When the newer one holds ``most`` words, it
    becomes the older one, whose words are dropped; a word that is met again moves
    to the newer. Frequent words so stay, while rare ones pass through, and
    memory stays bounded. New words are learned in portions, since learning takes
    far more memory than what is kept of them.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable], most: int):
        self.learn, self.most = learn, most
        self.newer: dict = {}
        self.older: dict = {}

    def __call__(self, words: list[str]) -> Iterator:
        """What is known of each of ``words``, in their order."""
        if missing := set(words).difference(self.newer):
            if len(self.newer) >= self.most:
                self.newer, self.older, missing = {}, self.newer, set(words)
            again = {word: self.older[word] for word in missing if word in self.older}
            self.newer.update(again)
            unknown = list(missing.difference(again))
            for i in range(0, len(unknown), WORDS_AT_ONCE):
                portion = unknown[i:i + WORDS_AT_ONCE]
                self.newer.update(zip(portion, self.learn(portion), strict=True))
        return map(self.newer.__getitem__, words)


def portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in turn, in lists of bounded size."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text)
        if chars > CHARS_AT_ONCE:
            yield held
            held, chars = [], 0
    if held:
        yield held


def joined_words(texts: list[str], known: RecentWords) -> Iterator[bytes]:
    """What is known of the words of each text, one after the other.

    Texts are parted at single blanks, which go with the word after them. Each
    distinct word is looked up once, however often the texts hold it.
    """
    split = [text.partition(" ") for text in texts]
    rest = pc.split_pattern(pa.array([r if blank else None for _, blank, r in split], pa.large_string()), " ")
    words = rest.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = pa.array(list(known([f" {word}" for word in distinct])), pa.large_binary())
    found = found.take(words.indices)
    ends = np.frombuffer(found.buffers()[1], np.int64)[rest.offsets.to_numpy()].tolist()
    data = memoryview(found.buffers()[2] or b"")
    for first, begin, end in zip(known([first for first, *_ in split]), ends, ends[1:]):
        yield first + data[begin:end]


class TextEncoder:
    """Ids of whole texts, encoding each word once while it is in use.

    The tokenizers used here never join characters across the start of white
    space, so a text's ids are those of its words in turn, and most words of a
    corpus were seen before. New words are encoded together: plain letters as lines, which
    saves the tokenizer's search for words in them, the others with its end token between them.
    """

    def __init__(self, tokenizer_file: str, words_only: bool, words_kept: int):
        self.file = tokenizer_file
        self.parts = str.split if words_only else PART.findall
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids do not fit into two bytes")
        self.gap_id, gap = max(self.tokenizer.get_added_tokens_decoder().items())
        self.gap = gap.content
        self.spelling = {b: c for c, b in byte_values().items()}
        self.line_id = self.tokenizer.token_to_id(self.spelling[0x0A])
        self.known = RecentWords(self._encoded if words_only else self._learn, words_kept)

    @functools.cached_property
    def lines(self) -> Tokenizer:
        """The tokenizer for texts that are spelled already, which it splits at line ends only."""
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.pre_tokenizer = pre_tokenizers.Split(self.spelling[0x0A], "isolated")
        return tokenizer

    @functools.cached_property
    def literal(self) -> Tokenizer:
        """The tokenizer that takes the end token's name in a text as ordinary text."""
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _learn(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, from those of its parts."""
        letters = {word for word in words if LETTERS_ONLY.fullmatch(word)}
        parts = {word: PART.findall(word) for word in words if word not in letters}
        others = set(chain.from_iterable(parts.values())) - letters
        letters.update(found := [part for part in others if LETTERS_ONLY.fullmatch(part)])
        others.difference_update(found)
        spelled = "\n".join(letters).encode().decode("latin-1").translate(self.spelling)
        known = dict(zip(letters, self._split_ids(self.lines, spelled, self.line_id)))
        known.update(zip(others, self._encoded(others)))
        return (known[word] if word in letters else b"".join(map(known.__getitem__, parts[word])) for word in words)

    def _encoded(self, words: Iterable[str]) -> Iterator[bytes]:
        return self._split_ids(self.tokenizer, self.gap.join(words), self.gap_id)

    @staticmethod
    def _split_ids(tokenizer: Tokenizer, text: str, gap_id: int) -> Iterator[bytes]:
        """The ids of each word of a text that has the token ``gap_id`` between them."""
        found = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u2")
        ends = [*(2 * np.flatnonzero(ids == gap_id)).tolist(), 2 * len(ids)]
        raw = ids.tobytes()
        return (raw[begin:end] for begin, end in zip([0, *(e + 2 for e in ends[:-1])], ends))

    def _literal(self, text: str) -> bool:
        """Whether only the tokenizer itself can split ``text``."""
        return self.gap in text or any(c in text for c in SEPARATORS)

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` without special tokens, as little-endian 16-bit integers."""
        return next(self.all([text]))

    def all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; new words of several texts are encoded together."""
        return chain.from_iterable(map(self._together, portions(texts)))

    def _together(self, texts: list[str]) -> Iterator[bytes]:
        literal = [self._literal(text) for text in texts]
        loose = [not own and LOOSE_BLANK.search(text) is not None for text, own in zip(texts, literal)]
        found = joined_words([t for t, own, gaps in zip(texts, literal, loose) if not own and not gaps], self.known)
        for text, own, gaps in zip(texts, literal, loose):
            if own:
                ids = self.literal.encode(text, add_special_tokens=False).ids
                yield np.array(ids, "<u2").tobytes()
            else:
                yield b"".join(self.known(self.parts(text))) if gaps else next(found)


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str, words_only: bool = False,
                 words_kept: int = WORDS_KEPT) -> TextEncoder:
    """The encoder of this Python process, which keeps its words from task to task.

    ``words_only`` tells that the tokenizer drops white space. ``words_kept``
    trades memory for time, about 150 MB a million words.
    """
    return TextEncoder(tokenizer_file, words_only, words_kept)

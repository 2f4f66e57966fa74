"""Token ids of whole texts, with a per-process memory of words already encoded.

The vocabularies used here drop white space, so a text's ids are those of its space-separated chunks in
order. Natural text repeats its words; each distinct word is encoded once per worker and then looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

END_ID = 2
REMEMBERED_WORDS = 600_000
MARK = "\x00"  # stands between new words that are encoded together
BEYOND = "\u0130"  # letters before it are Latin ones with one small letter each
CLOSING = ",."  # signs that may end a plain word
VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file: `path`, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts with a word-level BPE vocabulary into little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the parallelism
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        [self.mark] = self._ids(MARK)
        # The vocabulary's merges alone, for words that are already spelt as the model wants them.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        # How the model spells each plain letter; capitals as small letters.
        spelt = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [chr(i) for i in range(ord(BEYOND)) if chr(i).isalpha()]
        self.spelling = {ord(c): "".join(p for p, _ in spelt(c.lower())) for c in letters} | {ord(c): f" {c}" for c in CLOSING}
        self.plain = re.compile(f"[{''.join(letters)}]+[{CLOSING}]?").fullmatch
        sample = ["Two", "words,", "then", "thr\u00e9e.", "(4)"]
        if not np.array_equal(self._ids("\n".join(sample)), np.frombuffer(self.encode([" ".join(sample)])[0], "<u4")):
            raise ValueError("this vocabulary does not encode words apart from each other")

    def _ids(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of whole texts; null and empty texts have none."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        look = self.known.__getitem__
        return [b"".join(map(look, words)) for words in split]

    def _learn(self, new: set[str]) -> None:
        """Encode new words. Words of plain letters, with or without a closing comma or full stop, go straight to the
        vocabulary's merges; the whole tokenizer takes the others, with a mark between them that no other word's ids
        hold. Either way all words go in one call."""
        plain = list(filter(self.plain, new))
        if plain:
            ids = np.asarray(self.merges.encode_batch_fast([" ".join(plain).translate(self.spelling)])[0].ids, "<u4")
            parts = np.fromiter((1 if w.isalpha() else 2 for w in plain), np.int64, len(plain))  # the closing sign is a part
            self._remember(plain, ids, (np.flatnonzero(self.closes[ids]) + 1)[np.cumsum(parts) - 1])
        others = [w for w in new.difference(plain) if MARK not in w]
        ids = self._ids("".join(f"{w} {MARK} " for w in others))
        marks = np.flatnonzero(ids == self.mark)
        self._remember(others, np.delete(ids, marks), marks - np.arange(len(marks)))
        self.known.update((w, self._ids(w).tobytes()) for w in new if MARK in w)

    def _remember(self, words: list[str], ids: np.ndarray, stops: np.ndarray) -> None:
        """Keep the ids of words that stand back to back, each up to its stop."""
        raw, ends = ids.tobytes(), (stops * 4).tolist()
        self.known.update((w, raw[a:b]) for w, a, b in zip(words, [0, *ends], ends))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file."""
    return WordEncoder(path)

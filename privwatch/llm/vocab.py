"""Token ids from tokenizer files of the ``tokenizers`` library, word by word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from privwatch.llm.words import CACHED_WORDS, WordCache


class WordTokenizer:
    """The ids of whole texts, with every distinct word encoded once.

    Byte-level vocabularies and those that drop white space split a text at
    its spaces before they merge, so its ids are those of its words in order.  Texts that
    hold the string of an added token, such as an end mark, go to the tokenizer whole.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = CACHED_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        probe = self.tokenizer.encode("a b", add_special_tokens=False).ids
        apart = [i for w in ("a", "b") for i in self.tokenizer.encode(w, add_special_tokens=False).ids]
        self.drops_space = probe == apart
        self.words = WordCache(self._word_ids, cached_words)

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        return self._ids(words if self.drops_space else [" " + w for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        # Where white space counts, a single space belongs to the word after it; runs of
        # spaces and spaces at the ends are left to the tokenizer too.
        odd = self.added.search if self.drops_space else self._is_odd
        plain = [text for text in texts if not odd(text)]
        ids = self.words.join(plain, after_first=not self.drops_space)
        if not self.drops_space:
            ids = map(bytes.__add__, self._ids([text.partition(" ")[0] for text in plain]), ids)
        found = dict(zip(plain, ids, strict=True))
        return [found[text] if text in found else self._ids([text])[0] for text in texts]

    def _is_odd(self, text: str) -> bool:
        return "  " in text or text[:1] == " " or text[-1:] == " " or bool(self.added.search(text))


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str, cached_words: int = CACHED_WORDS) -> WordTokenizer:
    """One tokenizer per Python process."""
    return WordTokenizer(tokenizer_file, cached_words)

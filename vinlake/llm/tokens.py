"""Token ids of whole texts from a public tokenizer file, word by word.

The tokenizer drops white space and never lets a token cross it, so every
distinct word of a batch is encoded once and its ids are put wherever the word
stands.  Words of plain letters with closing punctuation go straight to the
tokenizer's merge model; all others take its whole path.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vinlake.llm.work import ranges

# Latin letters (without combining marks) and ASCII punctuation, two classes that the tokenizer splits apart.
LETTERS = "^[a-zß-öø-ÿÀ-ÖØ-Þ]*"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def byte_letters() -> dict[int, str]:
    """The visible letters that stand for UTF-8 bytes in byte-level
    vocabularies: printable Latin-1 stands for itself, other bytes follow from
    U+0100 on.  By code point of Latin-1 characters, as their bytes' letters."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    letter = [chr(b) if b in plain else chr(0x100 + others.index(b)) for b in range(256)]
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}


class WordTokenizer:
    """Encodes batches of texts with the tokenizer whose file has ``definition``."""

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model, self.letters = self.whole.model, byte_letters()

    def parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text end to end, and how many each has."""
        plain = pc.match_substring_regex(texts, LETTERS + "$").to_pylist()
        encoded = [
            [t.id for t in self.model.tokenize(x if x.isascii() else x.lower().translate(self.letters))]
            if direct
            else self.whole.encode(x, add_special_tokens=False).ids
            for x, direct in zip(texts.to_pylist(), plain, strict=True)
        ]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum())), lengths

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words, of which many share their letters or punctuation."""
        stems = pc.ascii_rtrim(words, PUNCTUATION)
        plain = pc.match_substring_regex(stems, LETTERS + "$")
        stems = pc.if_else(plain, stems, words).dictionary_encode()
        ends = pc.if_else(plain, pc.replace_substring_regex(words, LETTERS, ""), "").dictionary_encode()
        ids, lengths = self.parts(pa.concat_arrays([stems.dictionary, ends.dictionary]))
        codes = np.stack([stems.indices.to_numpy(), ends.indices.to_numpy() + len(stems.dictionary)], axis=1)
        return repeated(ids, lengths, codes.ravel()), lengths[codes].sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for whole texts."""
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = lists.flatten().dictionary_encode()
        ids, lengths = self.words(words.dictionary)
        codes = words.indices.to_numpy()
        ends = np.append(0, np.cumsum(lengths[codes]))
        words_before = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64))
        return repeated(ids, lengths, codes), np.diff(ends[words_before])


def repeated(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The values of group ``codes[0]``, then of ``codes[1]`` and so on; the
    groups lie end to end in ``values``."""
    return values[ranges((np.cumsum(lengths) - lengths)[codes], lengths[codes])]

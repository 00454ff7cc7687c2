"""Texts to token ids with the tokenizers library.

The tokenizer drops white space and never joins characters across it, so each distinct
word is encoded once and its ids are reused wherever the word occurs. ``tokenizer_file``
is the path of the tokenizer's JSON file on every executor.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lexidex.llm.arrays import coded, words

CACHED_WORDS = 400_000
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def vocabulary_size(tokenizer_file: str) -> int:
    return _tokenizer(tokenizer_file).get_vocab_size()


@lru_cache(maxsize=2)
def _known(path: str) -> dict[str, bytes]:
    return {}


@lru_cache(maxsize=1)
def _byte_letters() -> dict[int, str]:
    """How a byte-level model spells each Latin letter outside ASCII."""
    from tokenizers.pre_tokenizers import ByteLevel
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100) if _PLAIN.fullmatch(chr(c))}


def _encode_words(found: list[str], path: str, known: dict[str, bytes]) -> None:
    """Add the ids of words that ``known`` lacks, as bytes of 32-bit integers.

    A word of Latin letters is one unit of the byte-pair model, which takes it directly;
    all others pass through the whole tokenizer."""
    tokenizer = _tokenizer(path)
    model, spelling = tokenizer.model, _byte_letters()
    marks = {m: np.array(tokenizer.encode(m, add_special_tokens=False).ids, "<i4").tobytes() for m in ".,"}
    rest = []
    for word in found:
        stem = word[:-1] if word[-1] in marks else word  # after a letter, a token of its own
        if not _PLAIN.fullmatch(stem):
            rest.append(word)
            continue
        ids = known.get(stem)
        if ids is None:
            plain = stem.lower() if stem.isascii() else stem.lower().translate(spelling)
            ids = known[stem] = array("i", [t.id for t in model.tokenize(plain)]).tobytes()
        if stem is not word:
            known[word] = ids + marks[word[-1]]
    for at in range(0, len(rest), 2000):
        part = rest[at:at + 2000]
        made = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(made.ids, "<i4").tobytes()
        ends = np.searchsorted(np.array(made.word_ids, np.int64), np.arange(len(part)), "right") * 4
        start = 0
        for word, end in zip(part, ends.tolist()):
            known[word] = ids[start:end]
            start = end


def encode(texts: pa.Array, tokenizer_file: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, ``end_id`` after each text's, and the offsets at
    which each text's begin. A null text counts as empty."""
    known = _known(tokenizer_file)
    if len(known) > CACHED_WORDS:
        known.clear()
    flat, offsets = words(texts)
    codes, distinct = coded(flat)
    distinct = distinct.to_pylist()
    missing = [w for w in distinct if w not in known]
    if missing:
        _encode_words(missing, tokenizer_file, known)
    pieces = [known[w] for w in distinct] + [np.array([end_id], "<i4").tobytes()]
    pool = np.frombuffer(b"".join(pieces), "<i4")
    size = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    first = np.cumsum(size) - size
    codes = np.insert(codes.astype(np.int64), offsets[1:], len(distinct))
    lengths = size[codes]
    ends = np.cumsum(lengths)
    ids = pool[np.repeat(first[codes] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
    stops = ends[offsets[1:] + np.arange(len(offsets) - 1)] if len(ends) else np.empty(0, np.int64)
    return ids, np.concatenate([[0], stops])

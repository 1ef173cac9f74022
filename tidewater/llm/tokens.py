"""Token ids of whole texts, with each different word encoded once per task."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable
from functools import cache

#: Memory for the words one task remembers; later new words are encoded each time they come.
MEMORY_BYTES = 32 << 20
#: What a remembered word takes besides its letters and ids.
_ENTRY_BYTES = 180
VOCABULARY = "word_bpe_49k.json"
_TRAILING = b".,;:!?*#$%&|"
#: Words on which the short way for plain letter runs must agree with the whole tokenizer.
_PROBES = ("word", "Words,", "größte", "ÉTÉ.!!", "ciónó***", "\"a1\"##", "thndatwhble")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@cache
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def word_encoder(path: str) -> Callable[[str | None], bytes]:
    """A function giving a text's ids as little-endian unsigned 32-bit integers.

    ``path`` names a ``tokenizers`` file whose tokens never cross white space,
    such as a BPE vocabulary with word ends.  A text's ids are then those of
    its words, one after the other.  NULL counts as empty; no special tokens
    are added.  New words made of letters go straight to the merge model,
    provided this agrees with the whole tokenizer on some probe words.  The
    words it remembers are freed with the function.
    """
    tokenizer, known, letters, room = _tokenizer(path), {}, _byte_letters(), MEMORY_BYTES
    model = tokenizer.model

    def whole(word: bytes) -> bytes:
        return array("I", tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def short(word: bytes) -> bytes:
        core = word.rstrip(_TRAILING)
        if len(core) < len(word):
            if not core.decode()[-1:].isalpha():
                return whole(word)
            return ids(core) + ids(word[len(core):])
        if core.isalpha():
            lower = word.lower()
            piece = lower.decode()
        else:
            letter_run = word.decode()
            if not letter_run.isalpha() or "Σ" in letter_run or not unicodedata.is_normalized("NFC", letter_run):
                return whole(word)
            lower = letter_run.lower().encode()
            if not lower.decode().isalpha():
                return whole(word)
            piece = lower.decode("latin-1").translate(letters)
        if lower != word and lower in known:
            return known[lower]
        return array("I", [t.id for t in model.tokenize(piece)]).tobytes()

    def ids(word: bytes) -> bytes:
        nonlocal room
        found = known.get(word)
        if found is None:
            found = encode_word(word)
            if room > 0:
                known[word] = found
                room -= len(word) + len(found) + _ENTRY_BYTES
        return found

    encode_word = short
    try:
        agree = all(short(p.encode()) == whole(p.encode()) for p in _PROBES)
    except Exception:  # a model without this vocabulary's byte letters
        agree = False
    known.clear()
    encode_word = short if agree else whole

    def encode(text: str | None) -> bytes:
        words = (text or "").encode().split()
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            return b"".join(map(ids, words))

    return encode

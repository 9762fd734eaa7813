"""Token ids of whole texts from local tokenizer files, word by word with a bounded cache.

Byte-pair merges never cross from a visible character to white space, so a text splits there
without changing its ids, as it does between a letter and a stop or comma. Natural text repeats its
words, and most of them then come from the cache instead of the tokenizer. Of the others, plain words go
to the tokenizer's merges at once, and the rest is encoded many together, with something between them that
shows in the ids where each one ends.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as the tokenizers define it (the Unicode property, without the control separators).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No run is given back in part: what stands before a stop or comma is always the whole run.
PIECE = re.compile(f"[{SPACE}]*+[A-Za-zà-öø-ÿ]++(?=[.,!])|[{SPACE}]*+[^{SPACE}]++|[{SPACE}]++")

# White space other than single spaces and line ends.
UNEVEN = f"[{SPACE}]{{2}}|[\t\x0b-\r{SPACE[4:]}]"

LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
# Byte-level tokenizers never split such a word.
WHOLE = re.compile(f" ?[{LETTER}]+")

# Texts of these characters have the same words for Python's patterns as for the tokenizers'.
PLAIN = re.compile("[\t-\r -~À-ÖØ-öø-ÿ–—‘’“”…€£§°«»¿¡]*")
# How a vocabulary of lower-case words splits a text; white space between words is dropped.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")

LONGEST_CACHED = 40
# The first so many pieces stay, in each Python process; the frequent ones are among them. A Python worker
# keeps them for later tasks, some 150 bytes each, and an executor has several workers.
CACHED_PIECES = 300_000
PIECES_AT_ONCE = 300


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut(ids: np.ndarray, ends: np.ndarray, drop: int) -> list[bytes]:
    """``ids`` in parts up to each of ``ends``, each part without its last ``drop`` ids."""
    data, stops = ids.astype("<u4").tobytes(), (4 * ends).tolist()
    return [data[a : b - 4 * drop] for a, b in zip([0, *stops], stops)]


class WordEncoder:
    """Ids of a ``tokenizers`` file as little-endian unsigned 32-bit bytes."""

    most = CACHED_PIECES

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.cache: dict[str, bytes] = {"": b""}
        # The zero byte parts pieces if no merge joins it to anything.
        zeros = [i for token, i in self.tokenizer.get_vocab().items() if "Ā" in token]
        self.zero = zeros[0] if len(zeros) == 1 and self.ids(["\0"])[0].tolist() == zeros else None
        self.signs = self.byte_signs()

    def byte_signs(self) -> dict[int, str] | None:
        """What the merges see of each letter and the space; None if they may see a word in another form."""
        from tokenizers.pre_tokenizers import ByteLevel

        splits = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        if not isinstance(splits, ByteLevel) or splits.add_prefix_space or not splits.use_regex:
            return None
        if self.tokenizer.normalizer is not None or not all(token.special for token in added):
            return None
        letters = [c for c in map(chr, range(256)) if WHOLE.fullmatch(c)]
        return str.maketrans({c: splits.pre_tokenize_str(c)[0][0] for c in [" ", *letters]})

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(e.ids, dtype="<u4") for e in found]

    def encode_whole(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that the tokenizer would not split: they go to its merges at once."""
        merge, ids, ends = self.tokenizer.model.tokenize, [], []
        for word in "\n".join(words).translate(self.signs).split("\n"):
            ids += [token.id for token in merge(word)]
            ends.append(len(ids))
        return dict(zip(words, cut(np.asarray(ids, "<u4"), np.asarray(ends), drop=0)))

    def encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that the cache lacks."""
        whole = [p for p in pieces if WHOLE.fullmatch(p)] if self.signs else []
        found = self.encode_whole(whole) if whole else {}
        return found | self.encode_mixed([p for p in pieces if p not in found])

    def encode_mixed(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that the tokenizer may split."""
        # What stands next to them could change pieces that begin with an apostrophe or end in white space.
        alone = [p for p in pieces if self.zero is None or p[0] == "'" or p[-1].isspace() or "\0" in p]
        found = dict(zip(alone, (i.tobytes() for i in self.ids(alone))))
        joined = [p for p in pieces if p not in found]
        for k in range(0, len(joined), PIECES_AT_ONCE):
            some = joined[k : k + PIECES_AT_ONCE]
            ids = self.ids(["\0".join([*some, ""])])[0]
            found.update(zip(some, cut(ids, np.flatnonzero(ids == self.zero) + 1, drop=1), strict=True))
        return found

    def encode_parts(self, parts: pa.Array) -> pa.Array:
        """Ids of different pieces."""
        names = parts.to_numpy(zero_copy_only=False).tolist()
        coded = list(map(self.cache.get, names))
        new = self.encode_new([name for name, ids in zip(names, coded) if ids is None])
        short = (item for item in new.items() if len(item[0]) <= LONGEST_CACHED)
        self.cache.update(islice(short, max(0, self.most - len(self.cache))))
        return pa.array([new[name] if ids is None else ids for name, ids in zip(names, coded)], pa.large_binary())

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; a missing text has none.

        Each different piece of the texts given at once is looked up a single time, so many texts at once
        take less time than few. Texts with the zero byte, which parts the pieces, are encoded as a whole.
        """
        known = ["\0" not in (text or "") for text in texts]
        plain = pa.array([text if text and k else "" for text, k in zip(texts, known)], pa.large_string())
        marked = pc.replace_substring_regex(plain, f"([{LETTER}])([.,!])", "\\1\0\\2")
        marked = pc.replace_substring(pc.replace_substring(marked, " ", "\0 "), "\n", "\0\n\0")
        # Longer white space is not parted everywhere.
        spaced = pc.match_substring_regex(plain, UNEVEN).to_pylist()
        if any(spaced):
            split = ["\0".join(PIECE.findall(text)) if s else None for text, s in zip(texts, spaced)]
            marked = pc.coalesce(pa.array(split, pa.large_string()), marked)
        coded = of_parts(pc.split_pattern(marked, "\0"), self.encode_parts).to_pylist()
        return [ids if k else self.ids([text])[0].tobytes() for text, ids, k in zip(texts, coded, known)]

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text."""
        return self.encode_all([text])[0]


class LowerCaseEncoder(WordEncoder):
    """For vocabularies of lower-case words whose last token shows that the word ends there.

    ``Word``, `` word`` and ``word;`` then share what the cache holds of them. Each different word of the
    texts given at once is looked up a single time, so many texts at once take less time than few. Texts
    with characters beyond PLAIN are encoded as a whole.
    """

    most = 600_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        # Words come split and in lower case, so the tokenizer need only merge.
        settings["normalizer"] = None
        settings["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
        self.merger = Tokenizer.from_str(json.dumps(settings))
        self.merger.encode_special_tokens = True
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith(settings["model"]["end_of_word_suffix"])

    def encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        found = {}
        for k in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[k : k + PIECES_AT_ONCE]
            ids = np.asarray(self.merger.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            found.update(zip(some, cut(ids, np.flatnonzero(self.ends[ids]) + 1, drop=0), strict=True))
        return found

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of different words; an empty one has none."""
        names = words.to_numpy(zero_copy_only=False).tolist()
        coded = [b"" if name == "" else self.cache.get(name) for name in names]
        new = self.encode_new([name for name, ids in zip(names, coded) if ids is None])
        short = (item for item in new.items() if len(item[0]) <= LONGEST_CACHED)
        self.cache.update(islice(short, max(0, self.most - len(self.cache))))
        fresh = iter(new.values())
        return pa.array([next(fresh) if ids is None else ids for ids in coded], pa.large_binary())

    def encode_runs(self, runs: pa.Array) -> pa.Array:
        """Ids of what stands between white space, such as a word with its comma."""
        return of_parts(pc.ascii_split_whitespace(pc.replace_substring_regex(runs, WORD.pattern, r"\0 ")), self.encode_words)

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        plain = [PLAIN.fullmatch(text or "") is not None for text in texts]
        lower = pa.array([text.lower() if text and known else "" for text, known in zip(texts, plain)], pa.large_string())
        coded = of_parts(pc.ascii_split_whitespace(lower), self.encode_runs).to_pylist()
        return [ids if known else self.ids([text])[0].tobytes() for text, ids, known in zip(texts, coded, plain)]


def of_parts(parts: pa.ListArray, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Ids of texts from those of their parts; ``encode`` gets each different part once."""
    different = parts.values.dictionary_encode()
    coded = encode(different.dictionary).take(different.indices)
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, coded), pa.scalar(b"", pa.large_binary()))


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    lower = settings["model"].get("end_of_word_suffix") and "Lowercase" in json.dumps(settings["normalizer"])
    return LowerCaseEncoder(path) if lower else WordEncoder(path)

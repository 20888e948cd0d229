"""Public tokenizer files, read once and sent to the tasks with their code.

Three forms are known: rank files (``.tiktoken``), vocabularies of the
``tokenizers`` library (``.json``) and sentence-piece models (``.model``).
A byte-level ``.json`` vocabulary whose merges are listed in the order of their
ids gives the same ids through ``tiktoken``, at several times the speed; any
other one runs in its own library.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: The public split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOADED: dict[str, "Encoder"] = {}


@dataclass(frozen=True)
class TokenizerFile:
    """The bytes of a tokenizer file; ``version`` is their digest."""

    kind: str
    content: bytes

    @cached_property
    def version(self) -> str:
        return hashlib.sha256(self.kind.encode() + self.content).hexdigest()

    def load(self) -> "Encoder":
        """The encoder, built once in each process."""
        if self.version not in _LOADED:
            _LOADED[self.version] = Encoder(self)
        return _LOADED[self.version]


def read_tokenizer(name: str, folder: str | None = None) -> TokenizerFile:
    """Read ``name`` from ``folder``, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as f:
        return TokenizerFile(name.rpartition(".")[2], f.read())


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies: visible ones for themselves, the rest from 256 up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks_of_json(spec: dict) -> dict[bytes, int] | None:
    """Ranks of a byte-level vocabulary, or None if ranks can't stand for its merges."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
             and not before.get("add_prefix_space") and not spec.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                "ignore_merges"))
             and not any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized")))
    if not plain:
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(set(merged)):
        return None
    letters, added = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


class Encoder:
    """Token ids of whole texts, without begin, end or padding tokens."""

    def __init__(self, file: TokenizerFile):
        self.vocabulary: list[bytes] = []
        special: dict[str, int] = {}
        ranks = None
        if file.kind == "tiktoken":
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.content.splitlines())}
        elif file.kind == "json":
            spec = json.loads(file.content)
            ranks = _ranks_of_json(spec)
            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if ranks:
            import tiktoken

            bpe = tiktoken.Encoding(file.version[:8], pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
            self.ids = lambda text: bpe.encode_to_numpy(text, allowed_special="all")
            self.vocabulary = [b""] * (max([*ranks.values(), *special.values()]) + 1)
            for token, i in [*ranks.items(), *((k.encode(), i) for k, i in special.items())]:
                self.vocabulary[i] = token
        elif file.kind == "json":
            import tokenizers

            library = tokenizers.Tokenizer.from_str(file.content.decode())
            library.no_padding()
            library.no_truncation()
            self.ids = lambda text: np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)
        elif file.kind == "model":
            import sentencepiece

            library = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            self.ids = lambda text: np.array(library.encode(text), np.uint32)
        else:
            raise ValueError(f"unknown kind of tokenizer file: {file.kind}")

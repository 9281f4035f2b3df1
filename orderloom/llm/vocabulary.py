"""Load ``tokenizers`` definition files and detect how they handle word boundaries."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Tokenizer

# Split pattern of BPE vocabularies that use an end-of-word suffix and drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. Its size does not depend on the corpus, so it is safe to broadcast."""

    definition: str
    added_tokens: tuple[str, ...]
    # Whether text is split by the byte-level pattern with no preprocessing.
    byte_level: bool
    # Whether encoding each word separately gives the same tokens as encoding the full text.
    word_by_word: bool
    # The end-of-word suffix, if the tokenizer drops whitespace.
    word_end: str | None

    @classmethod
    def read(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file on the driver. Relative names resolve against ``TOKENIZER_DIR`` by default."""
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), file_name
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        normalizers = _get_component_steps(config["normalizer"], "normalizers")
        *splits, last_step = _get_component_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{"type": None}]
        token_configs = config["added_tokens"]
        is_standard = (
            last_step["type"] == "ByteLevel"
            and not last_step["add_prefix_space"]
            and not config["model"].get("dropout")
            and not any(
                token[option]
                for token in token_configs
                for option in ("single_word", "lstrip", "rstrip")
            )
        )
        byte_level = (
            is_standard
            and not splits
            and not normalizers
            and last_step.get("use_regex", True)
        )
        drops_whitespace = (
            is_standard
            and splits == [_WORD_SPLIT]
            and all(step in _WORD_NORMALIZERS for step in normalizers)
        )
        word_end = (
            config["model"].get("end_of_word_suffix") if drops_whitespace else None
        )
        added_tokens = tuple(token["content"] for token in token_configs)
        return cls(
            definition,
            added_tokens,
            byte_level,
            byte_level or drops_whitespace,
            word_end,
        )

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer without truncation or padding, single-threaded by default as a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []

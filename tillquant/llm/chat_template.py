"""A token-level chat template that encodes turns as token ids with a loss mask and decodes them again."""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import tiktoken

from tillquant.llm.batches import lengths_to_offsets

# Pre-tokenisation pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken character run, so long texts are encoded in chunks of this size.
_CHUNK_CHARS = 10_000

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    The three markers are special tokens, assigned the next ids after the vocabulary in that order. If a role or text
    contains a marker or a ``foreign`` special token from another template, that token is escaped by inserting a
    backslash after its first character. Already escaped tokens get an extra backslash, so escaping is reversible.

    Attributes:
        trained_roles: The roles whose text is included in the loss mask.
        train_on_turn_end: Whether the loss mask also includes the ``turn_end`` marker of those turns.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    foreign: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        special_tokens = [*self.markers, *self.foreign]
        reserved_chars = {"\\", *(token[:1] for token in special_tokens)}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved_chars & set(token[1:])
            for token in special_tokens
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and a first one not used inside"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        return self._control_opening.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._control_opening.sub(
            lambda match: match[0].removesuffix("\\"), text
        )

    @cached_property
    def _control_opening(self) -> re.Pattern:
        """Regex matching the first character of a special token and any backslashes that follow it."""
        special_tokens = [*self.markers, *self.foreign]
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}\\*(?={re.escape(token[1:])})"
                for token in special_tokens
            )
        )


class ChatCodec:
    """Encodes and decodes turns using a template and a byte-level vocabulary (the contents of a ``.tiktoken`` file)."""

    def __init__(self, template: ChatTemplate, vocabulary: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        marker_ids = {
            marker: max(ranks.values()) + offset
            for offset, marker in enumerate(template.markers, start=1)
        }
        self._template = template
        self._turn_start, self._role_end, self._turn_end = marker_ids.values()
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=marker_ids,
        )

    def assemble(self, turns: Sequence[Turn]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and a loss mask. Segments are encoded separately, so no token spans a mask boundary."""
        segments = []
        for role, text in turns:
            segments += [
                [self._turn_start],
                self._encode(role),
                [self._role_end],
                self._encode(text),
                [self._turn_end],
            ]
        offsets = lengths_to_offsets([len(segment) for segment in segments])
        trained_segments = (
            5
            * np.flatnonzero(
                [role in self._template.trained_roles for role, _ in turns]
            )
            + 3
        )
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[trained_segments]] += 1
        mask_deltas[
            offsets[trained_segments + 1 + self._template.train_on_turn_end]
        ] -= 1
        return (
            np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1]),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including markers and leaving the content escaped."""
        return self._encoding.decode(ids.tolist())

    def turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode token ids back into the ``(role, text)`` pairs passed to ``assemble``."""
        marker_positions = np.flatnonzero(ids >= self._turn_start).reshape(-1, 3)
        return [
            (self._content(ids[start + 1 : sep]), self._content(ids[sep + 1 : end]))
            for start, sep, end in marker_positions
        ]

    def masked_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped content selected by the loss mask, excluding markers."""
        spans = np.flatnonzero(
            np.diff(mask & (ids < self._turn_start), prepend=False, append=False)
        ).reshape(-1, 2)
        return "".join(self._content(ids[start:end]) for start, end in spans)

    def _content(self, ids: np.ndarray) -> str:
        return self._template.unescape(self.render(ids))

    def _encode(self, content: str) -> list[int]:
        chunks = _chunk_text(self._template.escape(content))
        return list(chain.from_iterable(map(self._encoding.encode_ordinary, chunks)))


def _chunk_text(text: str) -> Iterator[str]:
    """Split long text into chunks, breaking before a space where possible to align with token boundaries."""
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        last_space = text.rfind(" ", start + 1, start + _CHUNK_CHARS)
        end = last_space if last_space > 0 else start + _CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]

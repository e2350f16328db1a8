"""Count the tokens that a SentencePiece vocabulary makes of each text.

No piece of such a vocabulary reaches across the start of a word (white space
followed by other characters), so a text's count is the sum over its words.
Words that are one token as a whole are known beforehand: every vocabulary
string is encoded alone, once. They are counted by lookup; only the other words
go through the merges, and their counts are remembered while memory allows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewise.llm.common import map_texts

REMEMBERED_WORDS = 1 << 19  # per task; only speed depends on it
_LONG_WORD = 64
_UNIT = re.compile(r" *[^ \n]+| +|\n")
_SPACE = "▁"  # stands for a space inside pieces


class TokenCounter:
    """Token counts of texts, equal to encoding each text as a whole without added tokens."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        # A line feed keeps its neighbours apart if no piece holds one.
        self.by_word = not any("\n" in p or _SPACE in p.lstrip(_SPACE) for p in pieces) and self._adds_up()
        self.whole = {}
        if self.by_word:
            words = [p.replace(_SPACE, " ") for p in pieces]
            self.whole = {w: 1 for w, n in zip(words, self._merge(words), strict=True) if n == 1}
        self.known = _Known(self)

    def _merge(self, words: list[str]) -> list[int]:
        """Counts of strings inside a text, without the space that begins a text."""
        return [len(t) - 2 for t in self.processor.encode(["\n" + w for w in words], num_threads=1)]

    def _adds_up(self) -> bool:
        """Whether white space is kept as it is and a text begins with an added space."""
        probe = " a  probe \n\n of   white\tspace, é中 "
        parts = self._merge(_UNIT.findall(" " + probe))
        return len(self.processor.encode(probe)) == sum(parts) and len(self.processor.encode("\n")) == 2

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word:
            return len(self.processor.encode(text))
        if len(self.known) > REMEMBERED_WORDS + len(self.whole):
            self.known = _Known(self)
        return sum(map(self.known.__getitem__, _UNIT.findall(" " + text.replace(_SPACE, " "))))


class _Known(dict):
    """Counts by word: the whole-token words, and others as they are met."""

    def __init__(self, counter: TokenCounter):
        super().__init__(counter.whole)
        self.encode = counter.processor.encode

    def __missing__(self, word: str) -> int:
        count = len(self.encode("\n" + word)) - 2  # one by one: encoding a list starts threads each time
        if len(word) <= _LONG_WORD:
            self[word] = count
        return count


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes`` of UTF-8 and ``n_tokens``; ``model`` is the content of a SentencePiece file.

    A null text counts as empty, with 0 of both. Strings that look like special
    tokens are ordinary text. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        counter = TokenCounter(shared.value)
        return lambda texts: [[counter.count(t) for t in texts]]

    size = F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("long")
    sized = docs.select(F.col(f"`{id_col}`").alias("id"), size.alias("n_bytes"), F.col(f"`{text_col}`").alias("text"))
    return map_texts(sized, "text", prepare, "n_tokens long", keep=("id", "n_bytes")).withColumnRenamed("id", id_col)

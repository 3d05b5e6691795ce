"""Remove passages that an earlier document already has, by suffix automata.

Reference passages are sharded by anchor (see ``repeats``). A shard's suffix automaton accepts
every substring of the passages in it; documents stream through it in the order of their ids,
and the matching statistic (length of the longest suffix read so far that occurs in the shard)
shows each window that an earlier document has. A document joins the automaton after it has
been read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.batches import map_batches
from tablewright.llm.repeats import Passages, covered, with_spans

LENGTH = 50
#: Passages in one automaton: at about 90 words each, some 200 MB if no two share a word sequence.
CROWDED = 5000


class SuffixAutomaton:
    """Generalised suffix automaton over word sequences."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The target of ``word`` from ``state``, cloned if it also stands for longer strings."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        clone = self._state(self.length[state] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = clone
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matching_statistics(self, words: list[bytes]) -> Iterator[int]:
        """After each word, the length of the longest suffix that the automaton contains."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def earlier_windows(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Numbers of the windows that a smaller ``first`` has, by fragment; rows come sorted by (anchor, first)."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    found = []
    for _, shard in groupby(rows, key=lambda r: r.anchor):
        reference = SuffixAutomaton()
        for _, together in groupby(shard, key=lambda r: r.first):
            texts = []
            for row in together:
                texts.append(words := row.content.split())
                ends = [i for i, n in enumerate(reference.matching_statistics(words)) if n >= length]
                if ends:
                    found.append((row.anchor, row.frag, [i - length + 1 for i in ends]))
            for words in texts:
                reference.add(words)
        if len(found) >= 10_000:
            yield pd.DataFrame(found, columns=["anchor", "frag", "numbers"])
            found = []
    yield pd.DataFrame(found, columns=["anchor", "frag", "numbers"])


def remove_known_passages(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                          crowded: int = CROWDED) -> DataFrame:
    """One row per document: id, n_words, n_removed and kept (its remaining words, joined by a space).

    A word goes if it lies in ``length`` consecutive words that also start in a document with a
    smaller id; the input decides, not what is left. NULL and empty texts have no words. Rows
    that repeat an id do not count as earlier than each other; rows without an id come after
    all others. Further columns are ignored.
    """
    gram = 1 << (max(1, length // 4).bit_length() - 1)
    kind = Passages(words=True, length=length, gram=gram, earlier_only=True, compare=earlier_windows)

    def run(batch: pa.RecordBatch) -> dict:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = text.as_py().split()
            gone = covered(len(words), spans.as_py())
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if n_removed[-1] else words))
        return {"id": batch["id"], "n_words": n_words, "n_removed": n_removed, "kept": kept}

    found = with_spans(documents, kind, id_col, text_col, crowded).drop("others")
    return map_batches(found, run, "id long, n_words long, n_removed long, kept binary").withColumnRenamed("id", id_col)

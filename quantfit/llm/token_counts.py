"""Token counts under a unigram vocabulary, without producing the tokens.

A unigram tokenizer splits each word into the vocabulary pieces with the
highest summed score. Here an Aho-Corasick automaton lists all pieces that end
at each character, and dynamic programming carries only the best score and its
number of pieces. Ties are settled as the tokenizer does: of equal scores the
piece that starts first wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space inside pieces.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Scored pieces; ``worst`` is the least score; with ``by_bytes`` unknown characters count their UTF-8 bytes."""

    pieces: tuple[tuple[str, float], ...]
    worst: float
    by_bytes: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model file, read as a unigram vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary(tuple((model.id_to_piece(i), model.get_score(i)) for i in plain),
                      min(model.get_score(i) for i in ids), sum(map(model.is_byte, ids)) == 256)


class WordCounts(dict):
    """Pieces per word, worked out when first asked for.

    At most ``most`` words of up to ``longest`` characters are remembered at a time: longer ones,
    such as whole texts in scripts without spaces, hardly ever return.
    """

    def __init__(self, vocabulary: Vocabulary, most: int = 500_000, longest: int = 40):
        super().__init__()
        self.most, self.longest, self.by_bytes = most, longest, vocabulary.by_bytes
        self.unknown = vocabulary.worst - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        n = self.best_count(SPACE + word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = n
        return n

    def best_count(self, text: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, piece in self.automaton.iter(text):
            ending[last].append(piece)  # longest first
        scores, counts, unknown = [0.0], [0], False
        for end, pieces in enumerate(ending, 1):
            best = None
            for length, score in pieces:
                total = score + scores[end - length]
                if best is None or total > best:
                    best, count, start = total, counts[end - length] + 1, end - length
            is_unknown = False
            if not pieces or pieces[-1][0] > 1:
                total = self.unknown + scores[end - 1]
                if best is None or total > best:
                    more = len(text[end - 1].encode("utf-8", "surrogatepass")) if self.by_bytes else not unknown
                    best, count, is_unknown = total, counts[end - 1] + more, True
            unknown = is_unknown
            scores.append(best)
            counts.append(count)
        return counts[-1]


def count_text(counts: WordCounts, text: str) -> int:
    """Tokens of a text whose spaces open the word that follows; a first space is the usual leading one."""
    if not text:
        return 0
    words = text.replace(SPACE, " ").split(" ")
    return sum(map(counts.__getitem__, words if words[0] else words[1:]))


def token_counts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs``; null and empty texts have none.

    Other columns are ignored and repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(Vocabulary(*shared.value))
        for batch in batches:
            n = [count_text(counts, text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long"))

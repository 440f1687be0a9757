"""Counting the tokens of texts under a unigram vocabulary, without tokenising every occurrence.

A text is split at white space into pre-tokens, each of which starts with the
word mark.  A pre-token's tokens are those of its most likely segmentation into
vocabulary pieces.  Distinct pre-tokens are visited in sorted order, which walks
their trie: neighbours share a prefix, and the forward scores along it are kept,
so each shared prefix is scored once.  The token count at a pre-token's last
node is stored and reused for every occurrence.

Null, empty and blank texts have no tokens.  A character that no piece covers
counts one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Log-probabilities of pieces, and of one byte of a character that no piece covers."""

    pieces: dict[str, float]
    byte_score: float


def read_vocabulary(path: str, max_pieces: int = 1_000_000) -> Vocabulary:
    """The pieces of a SentencePiece model file, at most ``max_pieces`` since every executor gets them.

    A unigram model's scores are log-probabilities.  A merge model's scores are
    negated ranks, which Zipf's law turns into log-probabilities.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.vocab_size() > max_pieces:
        raise ValueError(f"{path} has {model.vocab_size()} pieces, more than {max_pieces}")
    plain = [
        i
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    ranked = all(score <= 0 and score == int(score) for score in scores.values())
    if ranked:
        total = math.log(sum(1 / (2 - score) for score in scores.values()))
        scores = {piece: -math.log(2 - score) - total for piece, score in scores.items()}
    return Vocabulary(scores, min(scores.values()) - 1)


class PrefixScorer:
    """Token counts of pre-tokens, by forward scores along the trie of all pre-tokens given together."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        #: Every ending of every piece, so that the search for pieces that end at a character can stop early.
        self.endings = {piece[i:] for piece in vocabulary.pieces for i in range(len(piece))}

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """The number of tokens of each distinct word."""
        pieces, endings, byte_score = self.vocabulary.pieces, self.endings, self.vocabulary.byte_score
        found: dict[str, int] = {}
        before = ""
        scores, tokens = [0.0], [0]  # best score and its number of tokens, for each prefix of the current word
        for word in sorted({WORD_MARK + w for w in words}):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                n_bytes = len(word[end - 1].encode())
                best, count = scores[end - 1] + n_bytes * byte_score, tokens[end - 1] + n_bytes
                for start in range(end - 1, -1, -1):
                    ending = word[start:end]
                    if ending not in endings:
                        break
                    score = pieces.get(ending)
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            found[word[1:]] = tokens[-1]
            before = word
        return found


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "n_tokens",
    remembered: int = 500_000,
) -> DataFrame:
    """Add the column ``output`` (long): the number of tokens of the whole text.

    Each task remembers the counts of about ``remembered`` distinct pre-tokens between batches.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = PrefixScorer(shared.value)
        known: dict[str, int] = {}
        for texts in batches:
            if len(known) > remembered:
                known = {}
            new: set[str] = set()
            for t in texts:
                new.update((t.as_py() or "").split())
            known.update(scorer.counts(new - known.keys()))
            count_of = known.__getitem__
            yield pa.array([sum(map(count_of, (t.as_py() or "").split())) for t in texts], pa.int64())

    return documents.withColumn(output, count(F.col(text)))

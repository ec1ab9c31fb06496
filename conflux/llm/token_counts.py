"""Token counts of texts under a unigram vocabulary.

A word's tokens are the segmentation with the highest total log-probability.
The distinct words of a task are inserted in a trie; the forward score of a
prefix (best score and its number of tokens) is computed when its node is
made, so words that begin alike share the work, and the node where a word
ends holds its count.

The vocabulary files carry merge ranks, not probabilities, so a piece of rank
r gets probability proportional to 1 / (r + 1), as word frequencies roughly
follow their rank.  A character outside the vocabulary counts as its UTF-8
bytes.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from conflux.llm.texts import map_texts, read_table

WORD_START = "▁"
#: Log-probability of one byte of a character that no piece covers.
BYTE_SCORE = -20.0
#: Trie nodes a task keeps before it starts afresh.
MOST_NODES = 1_500_000


def unigram_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece of a sentencepiece model file, from its rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


class PrefixTrie:
    """Counts tokens of words; nodes keep the best score and token count of their prefix."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        #: Lengths of the pieces of three characters or more, by their last three.
        self.lengths: dict[str, list[int]] = {}
        for size, ending in sorted({(len(p), p[-3:]) for p in scores if len(p) > 2}):
            self.lengths.setdefault(ending, []).append(size)
        self.clear()

    def clear(self) -> None:
        self.child: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]
        self.terminal: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """Inserts ``word`` (with its word-start mark) and returns its number of tokens."""
        child, best, tokens, scores, lengths = self.child, self.best, self.tokens, self.scores, self.lengths
        path, node = [0], 0
        for end, letter in enumerate(word, 1):
            step = node << 21 | ord(letter)
            following = child.get(step)
            if following is None:
                score = scores.get(letter)
                if score is None:
                    size = len(letter.encode("utf-8", "replace"))
                    top, count = best[node] + size * BYTE_SCORE, tokens[node] + size
                else:
                    top, count = best[node] + score, tokens[node] + 1
                for size in (2, *lengths.get(word[end - 3 : end], ())) if end > 2 else (end,) * (end == 2):
                    if size <= end and (score := scores.get(word[end - size : end])) is not None:
                        start = path[end - size]
                        if best[start] + score > top:
                            top, count = best[start] + score, tokens[start] + 1
                following = child[step] = len(best)
                best.append(top)
                tokens.append(count)
            node = following
            path.append(node)
        self.terminal[word] = tokens[node]
        return tokens[node]

    def count(self, words: list[str]) -> int:
        """Tokens of all ``words``."""
        known = self.terminal
        return sum([known[w] if w in known else self.insert(w) for w in words])


def count_tokens(df: DataFrame, path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``n_words`` (pieces between white space) and ``n_tokens`` of each whole text.

    A null, empty or blank text has no words and no tokens.
    """
    scores = df.sparkSession.sparkContext.broadcast(unigram_scores(path))

    def make():
        trie = PrefixTrie(scores.value)

        def run(texts: list[str]) -> list[list]:
            if len(trie.best) > MOST_NODES:
                trie.clear()
            words = [[WORD_START + w for w in t.split()] for t in texts]
            return [[len(w) for w in words], [trie.count(w) for w in words]]

        return run

    return map_texts(df, text_col, make, T.StructType().add("n_words", "long").add("n_tokens", "long"), keep)


def count_document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Word and token count of every document."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, root, "documents"), path)

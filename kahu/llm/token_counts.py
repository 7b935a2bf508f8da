"""Counting tokens under a unigram vocabulary, with work shared between words.

A text is cut into pre-tokens at white space, each with a leading word mark. Its
best segmentation has the highest sum of piece log-probabilities, which a forward
pass over the characters finds. Distinct pre-tokens form a trie, and the forward
scores of a prefix are computed once for every word that shares it. The trie is
walked depth first, which is the words in sorted order, so only the nodes on the
way to the current word are held; the token count at the node where a word ends is
stored. Characters that no piece covers count as one token per UTF-8 byte.

The vocabulary comes from a sentencepiece model file. Models of merge rules list
their pieces by rank and store no probabilities, so a piece of rank r gets
probability proportional to 1 / (r + 1), Zipf's law.

Each Python worker keeps the counts of a bounded number of words, so nothing is
shuffled and memory doesn't grow with the data.

Edge cases: null and empty texts have no tokens.
"""

from __future__ import annotations

import math
import os
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kahu.llm.texts import pick, scan_texts

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words whose counts a worker remembers before it starts anew.
MAX_WORDS = 1_000_000
# Log-probability of a byte that stands for a part of an unknown character.
BYTE_SCORE = -20.0


@cache
def piece_scores(model_file: str) -> dict[str, float]:
    """Piece to log-probability, without control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    plain = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    ranked = sorted(plain, key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
    return {model.id_to_piece(i): -math.log(r + 1) - total for r, i in enumerate(ranked)}


class WordCounts:
    """Token counts of words, computed along their trie."""

    def __init__(self, scores: dict[str, float], max_words: int = MAX_WORDS):
        self.scores, self.max_words = scores, max_words
        self.longest = max(map(len, scores), default=1)
        self.counts: dict[str, int] = {}

    def add(self, words: set[str]) -> None:
        """Store the counts of these words; fewer tokens win a tie between segmentations."""
        new = words.difference(self.counts)
        if len(self.counts) + len(new) > self.max_words:
            self.counts, new = {}, words
        get, longest = self.scores.get, self.longest
        # The nodes on the way to the current word: best score and its tokens.
        best, tokens, last = [0.0], [0], ""
        for word in sorted(new):
            shared, most = 0, min(len(last), len(word))
            while shared < most and last[shared] == word[shared]:
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, count = best[end - 1] + size * BYTE_SCORE, tokens[end - 1] + size
                for start in range(end - longest if end > longest else 0, end):
                    score = get(word[start:end])
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and tokens[start] + 1 < count:
                            top, count = score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            last = word


@cache
def worker_counts(model_file: str) -> WordCounts:
    """The counts that all tasks of this Python worker share."""
    return WordCounts(piece_scores(model_file))


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: white-space pre-tokens and tokens of the whole text.

    ``tokenizer_dir`` holds the vocabulary file; by default each Python process
    takes it from the environment variable TOKENIZER_DIR.
    """

    def make_scan():
        words = worker_counts(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))

        def scan(texts: list[str | None]) -> list[dict]:
            cut = [[MARK + w for w in (text or "").split()] for text in texts]
            words.add(set().union(*cut))
            return [{"n_words": len(c), "n_tokens": sum(map(words.counts.__getitem__, c))} for c in cut]

        return scan

    found = scan_texts(pick(docs, "doc_id", "text"), "text", make_scan, "n_words bigint, n_tokens bigint", "found")
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), F.col("found.n_tokens").alias("n_tokens"))

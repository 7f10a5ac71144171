"""Token counts of texts, without encoding them.

Most words of a text are themselves entries of the tokenizer's vocabulary. Which of
these strings the tokenizer gives back as one token is proved once, on the driver, by
encoding each of them alone; a pre-token among them counts one. Only the other
pre-tokens are merged, each distinct word once per worker process.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from keytally.llm.arrow import id_and_text, map_texts
from keytally.llm.tokenizing import WordTokenizer, loaded


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """The vocabulary's strings that its merges turn into one token."""
    model = WordTokenizer(tokenizer_json).tokenizer
    return frozenset(text for text, own in model.get_vocab(with_added_tokens=False).items() if [token.id for token in model.model.tokenize(text)] == [own])


class TokenCounter(WordTokenizer):
    """Counts what ``WordTokenizer`` would encode."""

    wants_ids = False
    joined = staticmethod(sum)

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        super().__init__(tokenizer_json)
        self._whole = whole

    def of_whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of_units(self, units: list[str]) -> int:
        whole, tokenize = self._whole, self.tokenizer.model.tokenize
        return sum(1 if unit in whole else len(tokenize(unit)) for unit in units)


def count_tokens(
    docs: DataFrame, tokenizer_json: str, limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit
    (more than ``limit`` tokens).

    Counts equal those of the tokenizers library without begin, end or added special
    tokens. A null text counts as empty, with no bytes and no tokens; repeated rows
    give repeated results, and a null id stays null. Other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def count(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        text_of, whole = shared.value
        counter = loaded(text_of, TokenCounter, whole)
        for ids, texts in parts:
            tokens = [counter.of_text(text) for text in texts]
            yield {
                "doc_id": ids,
                "n_bytes": [len(text.encode()) for text in texts],
                "n_tokens": tokens,
                "over_limit": [n > limit for n in tokens],
            }

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(id_and_text(docs, id_column, text_column), count, schema)

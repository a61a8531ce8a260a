"""Token counts of whole texts under a SentencePiece BPE model.

Most words of running text are vocabulary entries that the model encodes as a
single token. Which entries do so is proved once, by encoding each one alone;
the counting tasks then look words up in that table and hand only the other
words to the library's merge loop.

A text may be cut into words only where no vocabulary entry reaches across the
cut. ``cuts_are_safe`` checks this for the model at hand; a model that fails
the check has its texts encoded whole.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORDS = re.compile(r"\n| *[^ \n]+| +")
# Words remembered by a task, and characters of text cut into words at a time.
MEMO_WORDS = 500_000
CHUNK_CHARS = 1_000_000


def cuts_are_safe(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether texts may be cut before spaces and around line breaks.

    True when the model leaves characters and spaces as they are and no entry
    of its vocabulary has a space after another character or holds a line
    break beside other characters."""
    sample = " a  ﬁ Ａ\té "
    if model.normalize(sample).replace(SPACE, " ").strip(" ") != sample.strip(" "):
        return False
    if len(model.encode("\n\n", out_type=str)) != 3 or len(model.encode("a  ")) == len(model.encode("a")):
        return False
    entries = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return not any(len(e) > 1 and ("\n" in e or SPACE in e.lstrip(SPACE)) for e in entries)


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> list[str]:
    """Vocabulary strings that, encoded alone, give exactly one token."""
    words = [model.id_to_piece(i).replace(SPACE, " ") for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    alone = model.encode(["\n" + w for w in words], num_threads=1)
    before = len(model.encode("\n"))
    return [w for w, ids in zip(words, alone) if len(ids) == before + 1]


class WordCounts:
    """Tokens per word. Words not yet known are merged by the library, a batch
    at a time, and remembered up to a fixed number."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, single: list[str]):
        self.model = model
        self.single = dict.fromkeys(single, 1) | {"\n": 1}
        self.known = dict(self.single)
        self.before = len(model.encode("\n"))

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > MEMO_WORDS + len(self.single):
            self.known = dict(self.single)
        # The line break keeps the library's own leading space off the word.
        merged = self.model.encode(["\n" + w for w in words], num_threads=1)
        self.known.update(zip(words, [len(ids) - self.before for ids in merged]))

    def of_texts(self, texts: list[str]) -> list[int]:
        counts: list[int] = []
        start = 0
        while start < len(texts):
            end, chars, cut = start, 0, []
            while end < len(texts) and (chars < CHUNK_CHARS or end == start):
                text = texts[end]
                cut.append(WORDS.findall(" " + text.replace(SPACE, " ")) if text else [])
                chars += len(text)
                end += 1
            words = set().union(*cut)
            new = [w for w in words if w not in self.known]
            if new:
                self._learn(new)
                if any(w not in self.known for w in words):  # the memory was emptied
                    self._learn([w for w in words if w not in self.known])
            counts += [sum(map(self.known.__getitem__, c)) for c in cut]
            start = end
        return counts


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``.

    Counts equal those of the library on the whole text, without begin, end or
    other added tokens. A null or empty text has 0 bytes and 0 tokens; null
    ids and repeated rows keep a row each; other columns are ignored."""
    with open(model_path, "rb") as f:
        proto = f.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    single = whole_tokens(model) if cuts_are_safe(model) else None

    def count(batches):
        worker = sentencepiece.SentencePieceProcessor(model_proto=proto)
        words = WordCounts(worker, single) if single is not None else None
        for batch in batches:
            texts = batch.column(2).to_pylist()
            counts = (words.of_texts(texts) if words is not None
                      else [len(ids) for ids in worker.encode(texts, num_threads=1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))

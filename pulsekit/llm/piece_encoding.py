"""Encode texts with a SentencePiece model and decode them again.

When no piece of the model reaches across a word's leading white-space marker,
a text's segmentation is the segmentation of its marked words, one after the
other.  Each task therefore keeps a table of distinct marked words, segments a
word when it first occurs, and joins the ids back by position.  The table is
cleared when it reaches a fixed size, so memory stays bounded.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb

from pulsekit.llm.words import blocks, list_array
from pulsekit.runtime import ship_package

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
TABLE_WORDS = 250_000


def model_path(path: str | None = None) -> str:
    """The given model file, or the 32k model in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class WordTableEncoder:
    """The library's ``encode`` through a table of distinct marked words."""

    def __init__(self, path: str, table_words: int = TABLE_WORDS):
        self.processor = spm.SentencePieceProcessor(model_file=path)
        model = model_pb.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        # Normalisers may treat neighbouring words together; only the identity does not.
        self.by_word = (spec.name == "identity" and spec.add_dummy_prefix and spec.escape_whitespaces
                        and not spec.remove_extra_whitespaces
                        and not any(MARK in p.piece.lstrip(MARK) for p in model.pieces))
        self.table_words = table_words
        self.clear()

    def clear(self) -> None:
        self.table: dict[str, list[int]] = {MARK: [self.processor.piece_to_id(MARK)]}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, with the end id."""
        end = [self.processor.eos_id()]
        if not self.by_word:
            return self.processor.encode(texts, add_eos=True, num_threads=1)
        out = []
        for text in texts:
            words = MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []
            new = [w for w in set(words) if w not in self.table]
            if new:
                if len(self.table) + len(new) > self.table_words:
                    self.clear()
                    new = list(set(words) - self.table.keys())
                # The library adds the first marker itself.
                self.table.update(zip(new, self.processor.encode([w[1:] for w in new], num_threads=1), strict=True))
            out.append(list(chain(chain.from_iterable(map(self.table.__getitem__, words)), end)))
        return out


def encode_texts(docs: DataFrame, model: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", *, decode: bool = True) -> DataFrame:
    """``id, ids, decoded``: every text's piece ids, ending with the end id, and
    the text that the library decodes from them (null with ``decode=False``).

    The ids equal the library's own for the whole text.  A null or empty text has
    only the end id and decodes to an empty text.  Repeated rows are encoded each;
    other columns are ignored.  ``model`` is a file of the driver, sent to the
    executors."""
    spark = docs.sparkSession
    ship_package(spark)
    path = model_path(model)
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def encode(batches):
        encoder = WordTableEncoder(SparkFiles.get(name))
        for block in blocks(batches):
            ids = encoder.encode([t or "" for t in block.column("text").to_pylist()])
            texts = encoder.processor.decode(ids, num_threads=1) if decode else [None] * len(ids)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), list_array(flat, sizes, pa.int32()), pa.array(texts, pa.string())],
                ["id", "ids", "decoded"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(encode, f"id {id_type}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def encoding_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the decoded
    text, to compare encodings without storing them."""
    return encode_texts(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))

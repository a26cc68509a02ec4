"""Tokenizers give what the public libraries give, on odd and on stored texts."""

import os
import random

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamward.llm import bpe, queries, token_counts


def texts():
    random.seed(1)
    odd = ["", None, "a" * 3000 + "ab" * 500, "it's 's''s 'llx \x1c\x1d x\x85y　 z", "\n\n  x", "日本語テキスト🎉",
           "a<|endoftext|> b<|endoftext|>", " " * 700]
    return odd + ["".join(random.choices("abthe ing0é,'\nsl½\xa0", k=random.randint(1, 200))) for _ in range(400)]


def test_encoding_and_decoding(spark):
    ranks = queries.tokenizer_file(queries.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    ids = spark.createDataFrame([(t,) for t in texts()], "text string").select("text", bpe.encoded(ranks, F.col("text")).alias("ids"))
    for r in ids.select("text", "ids", bpe.decoded(ranks, F.col("ids")).alias("back")).collect():
        want = library.encode_ordinary(r.text or "")
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in want)
        assert bytes(r.back).decode() == (r.text or "")


def test_token_counts(spark, sf0001):
    definition = queries.tokenizer_file(queries.DEFINITION_FILE)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFINITION_FILE))
    made = spark.createDataFrame([(t,) for t in texts()], "text string")
    stored = spark.read.parquet(f"{sf0001}/documents.parquet").select("text")
    for r in made.union(stored).select("text", token_counts.token_count(definition, F.col("text")).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_round_trip_in_one_step(spark):
    ranks = queries.tokenizer_file(queries.RANK_FILE)
    made = spark.createDataFrame([(t,) for t in texts()], "text string")
    both = made.select("text", bpe.encoded(ranks, F.col("text")).alias("ids"),
                       bpe.encoded_and_decoded(ranks, F.col("text")).alias("t"))
    assert both.where("ids != t.ids OR t.decoded != CAST(coalesce(text, '') AS BINARY)").count() == 0
    assert both.where("t.ids IS NOT NULL").count() == len(texts())

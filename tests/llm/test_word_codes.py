"""Word encoding against the tokenizers library.  All texts are made up."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewstats.llm import jobs, word_codes

TEXTS = [None, "", " \n\t", "Hello  WORLD's end, isn't it?", "ΑΣ Σ İstanbul naïve café ½ ²³ x1y2", "a<|endoftext|>b <|startoftext|> <|EndOfText|>",
         "é漢😀\x00\x1c\x85  ", "z" * 3000, "don't 's 'S", "é Å", "word " * 5000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def spec(path):
    with open(path, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_transducer_holds_its_words_and_no_others(spec, tmp_path):
    rng = random.Random(1)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9))) for _ in range(3000)}
    known = word_codes.vocabulary(spec)
    held = dict.fromkeys(sorted(words)[::2])
    file = tmp_path / "words"
    file.write_bytes(word_codes.compile_words({w: known.merge(w) for w in held}))
    transducer = word_codes.WordTransducer(str(file))
    everything = sorted(words)
    sizes, values = transducer.codes(everything)
    assert [s >= 0 for s in sizes] == [w in held for w in everything]
    assert values.tolist() == [i for w in everything if w in held for i in known.merge(w)]
    # Shared beginnings and endings: far fewer states than letters.
    assert len(transducer.ends) < sum(len(w.encode()) for w in held) / 3


def test_frequent_words_are_counted_over_all_texts(spark):
    """A word that stands in few of very many texts is counted in full."""
    texts = spark.range(60_000).selectExpr("CASE WHEN id % 2000 = 7 THEN 'Rare, common' ELSE 'common' END AS text")
    assert word_codes.frequent_words(texts) == ["common", "rare"]
    rarest = texts.unionAll(spark.sql("SELECT explode(array('fig', 'kiwi', 'lime', 'pear', 'plum')) AS text"))
    assert word_codes.frequent_words(rarest) == ["common", "rare", "fig", "kiwi", "lime", "pear", "plum"]
    assert word_codes.frequent_words(rarest, size=1) == ["common"]


@pytest.mark.parametrize("words", [[], ["hello", "word", "café"]])
def test_encoding_equals_the_library(spark, spec, library, words):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, ids string")
    name = word_codes.share_words(spark, spec, words)
    ids = word_codes.encode_words(spark, spec, name, docs["text"]).alias("found")
    encoded = docs.select("doc_id", ids).withColumn("decoded", word_codes.decode_words(spec, F.col("found")))
    for row in encoded.collect():
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.found == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_job_returns_digests_of_odd_documents(spark, odd_tables, library):
    found = {r.doc_id: r for r in jobs.encode_documents_in_words(spark, odd_tables).collect()}
    documents = jobs.table(spark, odd_tables, "documents").select("doc_id", "text").collect()
    assert len(found) == len({d.doc_id for d in documents})
    for document in documents[:200]:
        ids = library.encode(document.text or "", add_special_tokens=False).ids
        row = found[document.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()

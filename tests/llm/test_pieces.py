import os
import random

import pytest

from simprep.llm.merge_counting import count_tokens
from simprep.llm.piece_encoding import decode_pieces, encode_pieces
from simprep.llm.queries import document_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up and deliberately awkward strings, repeated pairs and runs of spaces among them."""
    rng = random.Random(2)
    listed = ["", " ", "   a  b ", "▁x", "a" * 99, "ab" * 60, "</s> <unk> <0x0A>", "漢字 かな 😀", "\x00\r\n\t", "é é ﬁ", None]
    listed += ["".join(rng.choice("abcdeinthersoa .,") for _ in range(rng.randint(1, 200))) for _ in range(400)]
    return spark.createDataFrame(list(enumerate(listed)), "doc_id long, text string").repartition(3)


def test_counts_and_ids_equal_the_library(texts, model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = {r.doc_id: library.encode(r.text or "") for r in texts.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(texts, model_file).collect()} == {
        i: len(ids) for i, ids in expected.items()
    }
    assert {r.doc_id: r.token_ids or [] for r in encode_pieces(texts, model_file).collect()} == expected


def test_round_trip(texts, model_file):
    decoded = {r.doc_id: r.text for r in decode_pieces(encode_pieces(texts, model_file), model_file).collect()}
    assert decoded == {r.doc_id: r.text and r.text.replace("▁", " ") for r in texts.collect()}


def test_the_query_encodes_and_decodes_every_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    rows = document_pieces(spark, folder).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == texts
    assert all(r.token_ids for r in rows if r.text)


def test_odd_rows(odd_documents, model_file):
    counted = count_tokens(odd_documents, model_file, max_tokens=1_000).collect()
    assert len(counted) == odd_documents.count()
    by_id = {r.doc_id: r for r in counted}
    assert (by_id[3].n_bytes, by_id[3].n_tokens, by_id[3].over_limit) == (0, 0, False)
    assert by_id[6].over_limit and by_id[7].over_limit
    assert encode_pieces(odd_documents, model_file).where("token_ids is null").count() == 1
    assert count_tokens(odd_documents.limit(0), model_file).count() == 0

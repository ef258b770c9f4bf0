"""Test tokenization via the distinct-word lookup table against running SentencePiece on full texts."""

import hashlib

import pytest
from sentencepiece import SentencePieceProcessor

from takerate.llm import sentence_pieces
from takerate.llm.queries import (
    SENTENCE_PIECE_FILE,
    sentence_piece_round_trip,
    get_tokenizer_path,
)
from takerate.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import edge_case_rows
from tests.support import assert_rows_equal, run_sql

pytestmark = pytest.mark.usefixtures("tokenizer_files")


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(SENTENCE_PIECE_FILE)


def reference_tokenization(rows, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    return [
        (doc_id, model.encode(text or ""), model.decode(model.encode(text or "")))
        for doc_id, text in rows
    ]


def test_round_trip_report_matches_sentencepiece(spark, medium_dir, model_path):
    rows = reference_tokenization(
        run_sql("SELECT doc_id, text FROM documents", medium_dir)[1], model_path
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )
        for doc_id, ids, text in rows
    ]
    assert_rows_equal(sentence_piece_round_trip(spark, medium_dir), expected)


def test_handles_repeated_spaces_markers_and_unknown_characters(
    documents, rng, model_path, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "BUCKET_WORDS", 200)
    fragments = [*"  ▁\n\t\x00ﬁ😀\U000e00417", " " * 17, "the", "ing", "<s>", "<0x0A>"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(1500)
    ]
    assert_rows_equal(
        decode_pieces(encode_pieces(documents(rows), model_path), model_path),
        reference_tokenization(rows, model_path),
    )


def test_handles_edge_case_rows_and_empty_input(
    odd_documents, no_documents, model_path
):
    assert_rows_equal(
        decode_pieces(encode_pieces(odd_documents, model_path), model_path),
        reference_tokenization(edge_case_rows(), model_path),
    )
    assert_rows_equal(
        encode_pieces(odd_documents.filter("doc_id = 1"), model_path), [(1, [])]
    )
    assert decode_pieces(encode_pieces(no_documents, model_path), model_path).isEmpty()


def test_decode_ignores_null_ids(frame, model_path):
    ((_, ids, _),) = reference_tokenization([(1, "two words")], model_path)
    encoded_df = frame(
        [(None,), ([None, *ids, None],), ([],)], "ids array<int>"
    ).coalesce(1)
    assert_rows_equal(
        decode_pieces(encoded_df, model_path).select("text"),
        [("",), ("two words",), ("",)],
    )


def test_rejects_model_with_pieces_spanning_words(no_documents, model_path, tmp_path):
    # Deliberately corrupt the model by moving one piece's word-boundary marker to the middle.
    corrupt_model_path = tmp_path / "altered.model"
    proto = SentencePieceProcessor(model_file=model_path).serialized_model_proto()
    corrupt_model_path.write_bytes(
        proto.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="across words"):
        encode_pieces(no_documents, str(corrupt_model_path))

import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from guildhall.llm import queries
from guildhall.llm.bpe import Encoder, Vocabulary, decode_ids, encode_texts
from guildhall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, values


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


def test_encoding_matches_reference_tokenizer_on_edge_cases(library):
    rng = random.Random(1)
    parts = [
        *"ab=-.0 \n\t\r'<\x1c\x85\xa0é漢😀\N{IDEOGRAPHIC SPACE}",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
        "ing",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5_000)]
    texts += [part * n_repeats for part in parts for n_repeats in range(1, 70)]
    texts += [
        library.decode(rng.choices(range(50_000), k=6)).replace(" ", "")
        for _ in range(5_000)
    ]
    texts += [
        f"a{chr(codepoint)}'s {chr(codepoint)}1"
        for codepoint in (*range(0xD800), *range(0xE000, 0x32000, 3))
    ]
    texts += ["a" * 300_000, "".join(rng.choices("etaoinshr", k=300_000))]
    ids, offsets = Encoder(Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER))).encode(
        pa.array(texts)
    )
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert (
            ids[start:end].tolist()
            == library.encode(text, add_special_tokens=False).ids
        ), text[:100]


def test_edge_case_documents_round_trip(spark, library):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents()), "ids", "decoded"
    )
    encoded_df = encode_texts(docs_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    expected = sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )
    assert values(encoded_df) == sort_rows(
        (doc_id, library.encode(text).ids) for doc_id, text in expected
    )
    assert (
        values(decode_ids(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER)))
        == expected
    )


def test_decoding_matches_reference_tokenizer_on_arbitrary_ids(spark, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(300), 50_256, 50_257, 99_999], k=8) for _ in range(500)
    ]
    rows = [*enumerate(id_lists), (500, None), (501, [None, -1, 64])]
    encoded_df = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert values(
        decode_ids(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    ) == list(enumerate(expected))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER))


def test_handles_empty_input(spark):
    assert (
        encode_texts(
            create_documents_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_round_trip_query_hashes_ids_and_text(spark, sample_dir, library):
    expected = []
    for doc_id, text in values(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text).ids
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert values(queries.token_round_trip(spark, sample_dir)) == expected

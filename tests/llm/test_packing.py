import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playmart.llm import queries, recipe
from playmart.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from playmart.llm.tokenizing import Encoder
from tests.llm.corpus import make_docs_from_texts, generate_text, make_docs_from_rows
from tests.support import to_multiset


def get_vocabulary_path(name=recipe.VOCABULARY):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def group_by_sequence(pieces):
    """Group pieces by sequence ID and assert that each sequence is contiguous from offset 0."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(piece.length for piece in sequence_pieces[:-1]),
        ]
    return sequences


@pytest.mark.parametrize("name", [recipe.VOCABULARY, "byte_bpe_50k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_encoder_matches_full_text_tokenization(name, special_as_text):
    rng = random.Random(1)
    fragments = [
        *" \t\n\x0b\x1c\x85 ́\0'1!",
        "e",
        "'s",
        "ΟΔΟΣ",
        "İ",
        "😀",
        "語",
        "<|endoftext|>",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=12)) for _ in range(1000))]
    texts += [
        "<|ENDOFTEXT|>",
        *(
            "".join(rng.choices([*map(chr, range(256)), *"  'sSll"], k=9))
            for _ in range(5000)
        ),
    ]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = special_as_text
    encode = Encoder(get_vocabulary_path(name), special_as_text).load()
    encoded = [
        token_ids
        for batch in (texts[:2], texts[2:500], texts[500:])
        for token_ids in encode(pa.array(batch))
    ]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert list(map(unpacked, encoded)) == expected


def test_packs_examples_with_complementary_loss_token_counts_together():
    pieces = [
        Piece(i, 50, 0, 50, loss_tokens, b"")
        for i, loss_tokens in enumerate([5] * 4 + [45] * 4)
    ]
    sequences = fill_sequences(
        pieces, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert [[piece.loss_tokens for piece in sequence] for sequence in sequences] == [
        [45, 5]
    ] * 4


@pytest.mark.parametrize("max_gap", [None, 0])
def test_instruction_packing_respects_limits_and_preserves_tokens(
    spark, ids_of, max_gap
):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [
        (i, generate_text(i, rng.randrange(25)), generate_text(-i, rng.randrange(40)))
        for i in range(300)
    ]
    packing_args = (Encoder(get_vocabulary_path()), 2, limits, "source", max_gap, 100)
    pieces_df = pack_examples(make_docs_from_rows(spark, *rows), *packing_args)
    pieces = pieces_df.orderBy("start").collect()
    for doc_id, text, prompt in rows:
        group_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        loss_token_ids = [
            token_id
            for piece in group_pieces
            for token_id in unpacked(piece.token_ids)[
                piece.length - piece.loss_tokens :
            ]
        ]
        assert unpacked(b"".join(piece.token_ids for piece in group_pieces)) == [
            *ids_of(prompt),
            *ids_of(text),
            2,
        ]
        assert loss_token_ids == [*ids_of(text), 2]
        assert (
            len(group_pieces) == 1
            or max_gap == 0
            or len(loss_token_ids) > 48
            or group_pieces[0].doc_tokens > 128
        )
    sequences = group_by_sequence(pieces)
    for row in assemble_sequences(pieces_df, 7, limits).collect():
        group_pieces = sequences.pop(row.sequence_id)
        assert (
            row.length <= 128
            and len(group_pieces) <= 4
            and sum(piece.loss_tokens for piece in group_pieces) <= 48
        )
        padding = [7] * (0 if row.length.bit_count() == 1 else 128 - row.length)
        assert (
            unpacked(row.token_ids)
            == unpacked(b"".join(piece.token_ids for piece in group_pieces)) + padding
        )
    assert not sequences
    assert to_multiset(
        pack_examples(
            make_docs_from_rows(spark, *rows[::-1]).repartition(5), *packing_args
        )
    ) == to_multiset(pieces_df)


def test_packs_all_edge_case_rows(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, "word " * 200_000),
        *[(3, "again and again")] * 500,
    ]
    pieces = recipe.packed(make_docs_from_rows(spark, *rows)).collect()
    token_counts = Counter()
    expected_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    for doc_id, text in rows:
        expected_counts[doc_id] += len(ids_of(text)) + 1
    assert token_counts == expected_counts and group_by_sequence(pieces)
    assert recipe.packed(make_docs_from_texts(spark)).isEmpty()


def test_sequence_packing_query_packs_each_token_once_with_little_padding(
    spark, sample_dir, ids_of
):
    token_ids_by_doc = {
        doc.doc_id: [*ids_of(doc.text), 2]
        for doc in recipe.documents(spark, sample_dir).collect()
    }
    pieces = queries.sequence_packing(spark, sample_dir).orderBy("start").collect()
    token_counts = Counter()
    for piece in pieces:
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.offset + piece.length <= 4096
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert token_counts.total() > 0.99 * 4096 * len(group_by_sequence(pieces))

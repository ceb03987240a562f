import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import generate_words, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_dicts
from tillstar.llm import queries
from tillstar.llm.bin_slack import generate_packing_patterns, solve_subset_sum
from tillstar.llm.packing import pack_documents
from tillstar.llm.tokens import Encoder


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, vocabulary):
    tokenizer_json = vocabulary.with_name(request.param).read_text("utf-8")
    # Share one encoder across all examples so that its cache is tested too.
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}'é",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
        ).map("".join),
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 12), max_size=10), st.integers(0, 60))
def test_subset_sum_solution_is_optimal(items, capacity):
    solution = solve_subset_sum(sorted(set(items)), Counter(items), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(items) + 1)
        for subset in combinations(items, size)
    )
    assert Counter(solution) <= Counter(items)
    assert sum(solution) == max(total for total in subset_sums if total <= capacity)


def test_packing_patterns_fill_bins_where_greedy_packing_leaves_gaps():
    patterns = list(generate_packing_patterns({5: 100, 4: 100, 3: 100, 2: 400}, 10))
    assert all(sum(pattern) == 10 for pattern, _ in patterns)
    assert sum(n_bins for _, n_bins in patterns) == 200


def test_packs_every_token_exactly_once_including_edge_case_rows(
    spark, vocabulary, ids_of
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " ".join(generate_words(30_000, 4))),
    ]
    rows += [(n, " ".join(generate_words(n, n))) for n in range(5, 40)]
    packing = pack_documents(
        with_conflicting_columns(table(spark, rows)),
        vocabulary,
        1,
        48,
        shard_pieces=500,
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(packing.sequences(pad_id=50_256))
    }
    tokens_by_doc = defaultdict(list)
    for piece in collect_dicts(
        packing.pieces.join(packing.layout, "piece").orderBy("start")
    ):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        tokens_by_doc[piece["doc_id"]] += token_ids[
            piece["offset"] : piece["offset"] + piece["length"]
        ].tolist()
    assert tokens_by_doc == {
        doc_id: ids_of(text) * rows.count((doc_id, text)) for doc_id, text in rows
    }
    assert sum(row["n_tokens"] for row in sequences.values()) == sum(
        map(len, tokens_by_doc.values())
    )


@pytest.mark.parametrize(("text", "padding"), [("a b", 13), ("a b c", 0)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, vocabulary, ids_of, text, padding
):
    [sequence] = collect_dicts(
        pack_documents(table(spark, [(1, text)]), vocabulary, 1, 16).sequences(
            pad_id=300
        )
    )
    assert (
        np.frombuffer(sequence["ids"], "<u4").tolist() == ids_of(text) + [300] * padding
    )


def test_layout_is_independent_of_partitioning(spark):
    docs = table(
        spark, [(n, " ".join(generate_words(n % 7 * 90, n))) for n in range(200)]
    )
    assert_same_rows(
        queries.piece_report(docs.repartition(5)),
        queries.piece_report(docs.coalesce(1)),
    )
    assert collect_dicts(queries.piece_report(table(spark, []))) == []


def test_query_packs_contiguously_with_high_utilization(spark, sample_export, ids_of):
    docs = collect_dicts(queries.read_table(spark, sample_export, "documents"))
    tokens_by_doc = {row["doc_id"]: ids_of(row["text"]) for row in docs}
    pieces = collect_dicts(queries.packed_pieces(spark, sample_export))
    sequence_lengths = Counter()
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = tokens_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + piece["length"]], "<u4")
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)

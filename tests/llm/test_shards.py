"""Test the index permutation and the round trip of token ids through shard files."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.helpers import to_records
from tests.llm.texts import table
from watchledger.llm.pieces import PieceModel
from watchledger.llm.queries import training_shards
from watchledger.llm.shards import ShardLayout, permute, read_sequences, write_shards

TOKENS_SCHEMA = "doc_id long, ids binary"
LAYOUT = ShardLayout(sequence_length=64, sequences_per_shard=500, pad_id=7, key=5)
EOS_ID = 2


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, key=1)) == list(range(size))


def test_permutation_shuffles_and_depends_on_key():
    indices = np.arange(10_000)
    orders = [indices, permute(indices, 10_000, 1), permute(indices, 10_000, 2)]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.05
    assert 2**39 < permute(indices, 2**40 + 1, 1).max() <= 2**40


def mix_hash(value, seed=0):
    value = (value + (seed + 1) * 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def reference_permuted_index(index, size, key):
    """Permute one index with a six-round Feistel network, cycle-walking until it is in range."""
    base = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    left, right = divmod(index, base)
    for round_no in range(6):
        left, right = right, left ^ mix_hash(right ^ mix_hash(round_no, key)) % base
    index = left * base + right
    return index if index < size else reference_permuted_index(index, size, key)


@pytest.mark.parametrize("size", [1, 5, 16, 17, 1000])
def test_permutation_matches_reference_feistel_network(size):
    expected = [reference_permuted_index(index, size, 9) for index in range(size)]
    assert permute(np.arange(size), size, 9).tolist() == expected


def test_typical_dataset_round_trips_through_shards(spark, typical, tmp_path):
    n_sequences = training_shards(spark, typical, str(tmp_path)).count()
    sequences = list(read_sequences(str(tmp_path)))
    processor = PieceModel.load().processor
    stream = np.concatenate(
        [
            sequences[reference_permuted_index(n, n_sequences, 0)]
            for n in range(n_sequences)
        ]
    )
    stream = stream[stream != processor.eos_id()]
    recovered = np.split(stream, np.flatnonzero(stream == processor.bos_id()))[1:]
    texts = pd.read_parquet(f"{typical}/documents.parquet").text.tolist()
    assert sorted(ids[1:].tolist() for ids in recovered) == sorted(
        processor.encode(texts)
    )


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


def test_round_trip(spark, tmp_path):
    rng = Random(1)
    lengths = [0, 62, 63, 64, 100_000, *(rng.randrange(300) for _ in range(200))]
    docs = [
        (n, (*rng.choices(range(10, 65536), k=size), EOS_ID))
        for n, size in enumerate(lengths)
    ]
    docs += [docs[7], (None, (11, EOS_ID)), (8, (12, EOS_ID))]
    rows = [(n, np.array(ids, "<u2").tobytes()) for n, ids in docs] + [
        (900, None),
        (901, b""),
    ]
    tokens_df = table(spark, rows, TOKENS_SCHEMA).selectExpr(
        "*", "2 as slot", "0 as start", "1 as size"
    )
    path = str(tmp_path / "with space")
    index = sorted(
        to_records(write_shards(tokens_df, path, LAYOUT)), key=lambda row: row["slot"]
    )

    sequences = list(read_sequences(path))
    assert [row["slot"] for row in index] == list(range(len(sequences)))
    for row, sequence in zip(index, sequences):
        assert (row["shard"], row["byte_offset"]) == LAYOUT.locate(row["slot"])
        assert row["crc32"] == zlib.crc32(sequence) and set(
            sequence[row["n_tokens"] :]
        ) <= {7}
    ordered_rows = sorted(index, key=lambda row: row["sequence"])
    assert [row["slot"] for row in ordered_rows] == list(
        permute(np.arange(len(index)), len(index), 5)
    )
    stream = np.concatenate(
        [sequences[row["slot"]][: row["n_tokens"]] for row in ordered_rows]
    )
    recovered = np.split(stream, np.flatnonzero(stream == EOS_ID)[:-1] + 1)
    assert Counter(map(tuple, recovered)) == Counter(ids for _, ids in docs)
    assert {n for row in index for n in row["doc_ids"]} == {n for n, _ in docs}
    assert np.array_equal(list(read_sequences(path, first_slot=777)), sequences[777:])

    write_shards(tokens_df.repartition(5), str(tmp_path / "again"), LAYOUT, waves=1)
    assert read_shard_bytes(tmp_path / "again") == read_shard_bytes(
        tmp_path / "with space"
    )
    with pytest.raises(FileExistsError):
        write_shards(tokens_df, path, LAYOUT)


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(table(spark, [], TOKENS_SCHEMA), str(tmp_path)).isEmpty()
    assert not list(read_sequences(str(tmp_path)))
